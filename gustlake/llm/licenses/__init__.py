"""Detect license texts and notices by the digest of their canonical form."""
