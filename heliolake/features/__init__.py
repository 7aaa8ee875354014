"""Time-series feature extraction for the array columns of packed windows."""
