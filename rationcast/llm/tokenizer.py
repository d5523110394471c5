"""Encode text with a pretrained tokenizer file, exactly matching its native library's token ids."""

import hashlib
import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from importlib import import_module, metadata
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rationcast.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    to_lists,
    to_utf8_buffers,
)
from rationcast.llm.words import hash_slices, translate

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Whether a text ends in a one- or two-byte letter, indexed by its last two bytes.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_LETTER[0xC2:0xE0, 0x80:0xC0].flat = [
    chr(codepoint).isalpha() for codepoint in range(0x80, 0x800)
]

# A Python worker's piece cache stops accepting new entries at this size.
_MAX_CACHED_BYTES = 32 << 20

# Number of hash bits used to index the piece cache's hash table.
_SLOT_BITS = 22

# Each call looks up a distinct piece only once; chunks of about this size amortize that cost.
ENCODER_CHUNK_BYTES = 2 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class _PieceCache:
    """Bounded cache mapping text pieces to token ids, with constant-time lookup and no eviction."""

    def __init__(self) -> None:
        # Entry 0 is a sentinel (the empty piece) that unused slots point to.
        self._pieces = pa.array([b""], pa.large_binary())
        self.ids = pa.array([[]], pa.list_(pa.uint32()))
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's index in ``ids`` (0 on a miss), comparing bytes to rule out collisions."""
        indices = np.zeros(len(pieces), np.int32)
        missing = np.arange(len(pieces))
        for slots in self._slots(pieces):
            entries = self._entries[slots[missing]]
            is_match = np.asarray(
                pc.equal(self._pieces.take(entries), pieces.take(missing))
            )
            indices[missing[is_match]] = entries[is_match]
            missing = missing[~is_match]
        return indices

    def add(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        """Cache new pieces, inserting each into the first available of its two hash slots."""
        if self._pieces.nbytes + self.ids.nbytes >= _MAX_CACHED_BYTES:
            return
        entries = len(self.ids) + np.arange(len(pieces))
        is_inserted = np.zeros(len(pieces), bool)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, ids])
        for slots in self._slots(pieces):
            can_insert = ~is_inserted & (self._entries[slots] == 0)
            self._entries[slots[can_insert]] = entries[can_insert]
            is_inserted |= self._entries[slots] == entries

    @staticmethod
    def _slots(pieces: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffers(pieces)
        hashes = hash_slices(data, offsets[:-1], np.diff(offsets)).view(np.int64)
        return np.array([hashes, hashes >> _SLOT_BITS]) & ((1 << _SLOT_BITS) - 1)


class Encoder:
    """Text encoder backed by a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    No BOS, EOS or other special tokens are added, and truncation and padding are disabled. The
    encoder embeds the file's contents, so executors don't need access to the file.
    """

    def __init__(self, path: str) -> None:
        file = Path(path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither of {sorted(_LIBRARIES)}")
        self.library = _LIBRARIES[file.suffix]
        self.definition = file.read_bytes()
        library_version = f"{self.library} {metadata.version(self.library)}\n".encode()
        self.version = hashlib.sha256(library_version + self.definition).hexdigest()
        is_json = file.suffix == ".json"
        self._is_plain_byte_level = is_json and _is_plain_byte_level(
            json.loads(self.definition)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text token counts.

        For plain byte-level tokenizers, texts are split into pieces at boundaries no token can
        span. Most pieces are previously seen words, so only cache misses are sent to the library.
        """
        if not self._is_plain_byte_level:
            return from_lists(
                pa.array(self._ask_library(texts.to_pylist()), pa.list_(pa.uint32()))
            )
        data, offsets = to_utf8_buffers(texts)
        piece_offsets = self._safe_cuts(data, offsets)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        ids = self._piece_ids(pieces)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(piece_offsets, offsets)]
        return ids.flatten().to_numpy(), np.diff(token_offsets).astype(np.int64)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where text can be split without changing its tokenization.

        Splits fall before a word's leading space, between a letter and punctuation, and after an
        isolated newline.
        """
        # Zero the first and last byte of each text so the rules can't match across texts.
        masked = np.append(data, np.zeros(2, np.uint8))
        masked[offsets] = masked[offsets - 1] = 0
        spaces, newlines = (np.flatnonzero(masked == ord(char)) for char in " \n")
        delimiters = np.flatnonzero(translate(masked, self._ends_word).view(bool))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self._opens_piece[masked[spaces + 1]]
        is_boundary[delimiters] = _ENDS_LETTER[
            masked[delimiters - 2], masked[delimiters - 1]
        ]
        follows_non_space = (masked[newlines - 1] > ord(" ")) & (
            masked[newlines - 1] < 128
        )
        is_boundary[newlines + 1] = (
            follows_non_space & self._opens_piece[masked[newlines + 1]]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _piece_ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, caching new pieces until the cache is full."""
        dict_encoded = pieces.dictionary_encode()
        entries = self._memory.find(dict_encoded.dictionary)
        ids = self._memory.ids.take(entries)
        indices = np.arange(len(entries))
        if len(cache_misses := dict_encoded.dictionary.filter(entries == 0)):
            new_ids = self._encode_pieces(cache_misses.to_numpy(zero_copy_only=False))
            self._memory.add(cache_misses, new_ids)
            indices[entries == 0] = len(ids) + np.arange(len(new_ids))
            ids = pa.concat_arrays([ids, new_ids])
        return ids.take(indices[dict_encoded.indices.to_numpy()])

    def _encode_pieces(self, pieces: np.ndarray) -> pa.ListArray:
        """Tokenize pieces with the library, concatenating those whose prefix is a safe boundary.

        Longer inputs are cheaper per byte. Token byte lengths map the tokens back to their pieces.
        """
        safe_prefixes = {b" %c" % byte for byte in np.flatnonzero(self._opens_piece)}
        is_standalone = np.array(
            [piece[:2] not in safe_prefixes for piece in pieces], bool
        )
        inputs = chain(
            map(b"".join, batched(pieces[~is_standalone], 32)), pieces[is_standalone]
        )
        id_lists = self._ask_library(map(bytes.decode, inputs))
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        order = np.argsort(is_standalone, kind="stable")
        piece_offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces[order]), np.int64)
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), piece_offsets
        )
        return to_lists(ids, np.diff(token_offsets)).take(
            np.argsort(order, kind="stable")
        )

    def _ask_library(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Yield each text's token ids, calling the library in small batches to limit memory use."""
        for batch in map(list, batched(texts, 256)):
            if self.library == "sentencepiece":
                yield from self._tokenizer.encode(batch, num_threads=1)
            else:
                encodings = self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                yield from (encoding.ids for encoding in encodings)

    @cached_property
    def _memory(self) -> _PieceCache:
        return _PieceCache()

    @cached_property
    def _tokenizer(self):
        library = import_module(self.library)
        if self.library == "sentencepiece":
            return library.SentencePieceProcessor(model_proto=self.definition)
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = library.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _special_tokens(self) -> dict[int, bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            token_id: len(token) for token_id, token in self._special_tokens.items()
        }
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    @cached_property
    def _opens_piece(self) -> np.ndarray:
        """Lookup table marking bytes that cannot start whitespace or a special token."""
        can_start_piece = np.arange(256) > ord(" ")
        can_start_piece[
            _UNICODE_SPACE_LEAD_BYTES
            + [token[0] for token in self._special_tokens.values()]
        ] = False
        return can_start_piece

    @cached_property
    def _ends_word(self) -> bytes:
        """Lookup table marking newline and ASCII punctuation bytes not used in any special token."""
        delimiters = set(f"{string.punctuation}\n".encode()).difference(
            *self._special_tokens.values()
        )
        return bytes(byte in delimiters for byte in range(256))


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer losslessly splits unmodified text with the standard byte-level regex."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    for token in config.get("added_tokens", []):
        has_whitespace = token["content"].split() != [token["content"]]
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            has_whitespace,
        ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(unsupported_options)
    )
