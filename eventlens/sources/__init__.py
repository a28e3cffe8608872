"""Readers and decoders for the raw event inputs."""
