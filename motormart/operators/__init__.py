"""Generic DataFrame operators, independent of the vehicle and indicator domains."""
