"""Tokenization: byte-pair encoding and memory-mappable token files for training."""
