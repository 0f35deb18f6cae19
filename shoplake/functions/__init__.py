"""Column functions (native Spark expressions only): JSON paths, epoch and date handling, text cleaning."""
