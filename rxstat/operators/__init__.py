"""DataFrame -> DataFrame transforms.  None of them collects rows to the driver."""
