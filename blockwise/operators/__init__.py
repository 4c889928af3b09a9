"""Reusable DataFrame operators.

* ``cleaning``   - column names and missing values
* ``nearby``     - counts of events within a distance of points
* ``aggregates`` - grouped counts and means, distinct counts, top-k
* ``profiling``  - one-scan table profiles in long form
* ``stats``      - least squares and correlation matrices
* ``spatial``    - grid-indexed point-in-polygon join
* ``upsert``     - latest-row-per-key tables with idempotent merges
"""
