"""tallyback: point-in-time backtests of invoice credit policies on Spark.

The library rebuilds, for every invoice of a cohort, what was known about its
issuing partner and its paying client on the day it arrived, turns that into
exposure, aging, delinquency and track-record features, applies an ordered set
of hard cuts and a segment matrix, and reports how the invoices the policy
would have approved went on to pay.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark
built-ins; see ``tallyback.plans.queries`` for the named jobs.
"""

from tallyback.policy import Policy

__all__ = ["Policy"]
