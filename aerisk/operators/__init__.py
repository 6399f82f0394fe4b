"""DataFrame -> DataFrame operators. None reads the clock or writes; rules and times are arguments."""
