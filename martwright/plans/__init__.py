"""Build the mart's source, staging, dimension, fact and report tables from a raw extract."""
