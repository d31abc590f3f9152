"""rentwise: a Spark warehouse for short-stay rental listings.

Monthly listing scrapes, an area code lookup, a suburb lookup and two census
tables are cleaned through bronze and silver layers, kept as type-2 histories
for hosts and listings, joined into a star schema and summarised as monthly
marts and business analyses. Every step is a function from DataFrames to a
DataFrame built from Spark's own operators, so Catalyst plans, prunes and
pushes down the whole chain.
"""

__version__ = "0.1.0"
