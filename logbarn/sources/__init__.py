"""Where log objects come from: a bucket folder of files, or landed tables."""
