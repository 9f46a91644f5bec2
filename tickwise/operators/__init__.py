"""DataFrame -> DataFrame building blocks. Operators take frames and plain
parameters, never read the clock and never collect rows to the driver."""
