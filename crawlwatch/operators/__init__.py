"""DataFrame operators of the detection job, one module per stage."""
