"""Readers and decoders for the screening inputs, and the sinks."""
