"""Inputs: topic archives and live topics as record frames, change capture, landed files, feeds and Avro."""
