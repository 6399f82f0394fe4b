"""aerisk: respiratory exposure analytics on Spark.

Raw health records become per-patient vulnerability features; environment
readings (batch or streaming) are fanned out to every vulnerable patient at
their location and scored; alerts, location, population and patient reports
are derived from the score table. Every operator is a ``DataFrame -> DataFrame``
(or ``Column``) function built from Spark SQL built-ins, so Catalyst plans the
whole job and nothing row-by-row runs in Python.
"""

__version__ = "0.1.0"
