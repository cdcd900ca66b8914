"""NumPy kernels that the text operators run inside Spark tasks."""
