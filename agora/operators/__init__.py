"""DataFrame -> DataFrame building blocks; batch and streaming inputs alike."""
