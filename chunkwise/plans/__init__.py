"""Split plans, the split itself, generators and the staged daily pipeline."""
