"""DataFrame-to-DataFrame operators. None performs I/O."""
