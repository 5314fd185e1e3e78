"""DataFrame -> DataFrame operators of the stress monitor."""
