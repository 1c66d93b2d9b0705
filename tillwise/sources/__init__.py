"""Read and write tables on any file system that Spark supports."""
