"""skirmish: Spark-native analytics for two-sided team battles.

Raw battle records, protocol logs, usage reports and game dimension files are
turned into tables with DataFrame operators that batch and streaming jobs share.
"""

__version__ = "0.1.0"
