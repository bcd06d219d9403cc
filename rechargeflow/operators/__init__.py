"""Decoding, validation, fact building, lookups and reports.

* ``decode``         -- queue message JSON into the six report fields.
* ``facts``          -- validation reasons, fact rows, province lookup.
* ``reports``        -- reports over batch log facts and legacy layouts.
* ``stream_reports`` -- reports over message facts (batch or streaming).
* ``ranking``        -- numbering rows in a global order across tasks.
* ``forecast``       -- next day's hourly orders per province.
"""
