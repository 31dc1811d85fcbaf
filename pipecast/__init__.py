"""Sales demand planning on Spark.

From opportunity history, annual regional revenue targets and monthly seasonality
weights, pipecast cleans and checks the history, measures each team's deal size,
win rate and time to close, and works back to the revenue, won deals and newly
created opportunities each team needs every month.

Subpackages:

* ``functions``  column expressions (exact decimal division, date arithmetic, mappings)
* ``sources``    typed readers of the source tables and an atomic table store
* ``operators``  the planning models, data checks and diagnostics as DataFrame functions
* ``plans``      full builds, checked builds, resumable builds and job entry points
* ``streaming``  Structured Streaming jobs over the opportunity change log
"""

__version__ = "0.1.0"
