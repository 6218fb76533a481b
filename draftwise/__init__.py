"""draftwise: Spark jobs for five-versus-five team game analytics.

The package turns stored match, account, match-list, mastery and profile-page
responses into validated tables, computes pick and win statistics and role
pools, trains win-probability models with Spark MLlib, and recommends picks or
searches for strong lineups over whole tables of drafts.

Every public job is a function from DataFrames (or a data folder) to a
DataFrame; the caller owns the SparkSession.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
