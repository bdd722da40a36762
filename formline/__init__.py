"""Football match analytics on Spark.

The package turns delivered season-file lines into a current match table,
derives each team's pre-match form without looking ahead, fits result and
expected-goals models on a chronological split, and scores whole tables of
fixtures into probabilities, confidence tiers and recommendations.

Sub-packages:

* ``sources``   -- reading the feed tables, versioned table and model stores,
                   the CSV feature-table format.
* ``functions`` -- column expressions (dates, league points, decision rules).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs, one function per report or table.
* ``streaming`` -- Structured Streaming and incremental maintenance jobs.
"""

__all__ = ["config"]
