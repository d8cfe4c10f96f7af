"""Column-level helpers shared by batch and streaming operators."""
