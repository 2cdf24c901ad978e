"""DataFrame transformations. None of them modifies the store.

- Upload and feed ingestion: ``admission``, ``headers``, ``sheets``, ``claims``, ``submissions``.
- Published sheets: ``grid``, ``vessels``.
- Records: ``metrics``, ``buckets``, ``history``, ``gap_fill``, ``inventory``.
- Vehicle comparisons: ``benchmark``, ``neighbours``, ``ranking``, ``anomaly``, ``projection``, ``limits``.
- Fleet operator comparisons: ``fleets``, ``fleet_mix``.
- Order statistics for groups of any size: ``slices``, ``standing``, ``quantiles``, ``sketches``.
- Joins and graphs with skewed keys: ``skew``, ``components``.
"""
