"""periodica: ingest, clean and compare periodic payment series for many reporters at once.

The library is a set of plain ``DataFrame -> DataFrame`` operators:

* ``periodica.sources``    request planning, fetching, landing and scanning of API replies,
                           and reading or writing the long and wide tables;
* ``periodica.functions``  column-level parsers, rounding and the JSON record search;
* ``periodica.operators``  extraction, cleaning, analytics, audits and monitoring;
* ``periodica.plans``      whole jobs (clean, analysis, charts, ingest) wired from tables;
* ``periodica.streaming``  the same cleaning and monitoring kept current from a landing stream.

Every analytic operator is keyed by entity (``entity_code``), so one plan answers the
question for all reporters at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
