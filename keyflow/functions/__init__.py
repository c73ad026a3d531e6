"""Column expressions: text, byte codecs, JSON field rules, headers and shift activity."""
