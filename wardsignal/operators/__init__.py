"""DataFrame transformations.

``joins``, ``ordered``, ``intervals``, ``statistics``, ``impute`` and ``metrics`` are generic
utilities. The other modules apply them to the medical records.
"""
