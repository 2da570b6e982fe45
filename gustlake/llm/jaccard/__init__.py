"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

``frequencies`` computes each shingle's document frequency, ``prefixes`` builds signatures from each
document's rarest shingles, ``verification`` compares documents that share a signature, and
``components`` finds the connected components of the resulting links. ``join`` runs these stages in
order, optionally followed by ``link_counts``.
"""
