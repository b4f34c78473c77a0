"""carbonfold: a country-by-year CO2 and energy panel built as Spark jobs.

Landed emissions lines and indicator response pages are loaded into raw
tables, staged, joined into one panel and published as a country dimension
and fact tables, with data checks between the layers.
"""

__version__ = "0.1.0"
