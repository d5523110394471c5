"""The kit-demand model: features, the random forest, and studies that evaluate and extend it."""
