"""DataFrame -> DataFrame operators for keyed, ordered readings."""
