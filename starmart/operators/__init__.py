"""Generic DataFrame operators, independent of the transport domain.

All operators assume that the data may be heavily skewed toward a single key.
"""
