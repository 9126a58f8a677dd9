"""Early and mail ballot reporting on Spark.

From a ballot list, a voter file, a locality crosswalk and an election calendar,
the library detects the active election, keeps one ballot record per voter,
classifies each ballot by party, channel and state, and builds precinct, county,
statewide and daily reports that can be published as aggregate-only JSON.

Every step is a DataFrame transformation, so the same code runs on a laptop or
on a cluster.
"""

from ballotlens.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
