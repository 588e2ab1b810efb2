"""dossier: finance and compliance reporting as Spark DataFrame jobs.

The package turns raw exports (long measure tables, XML result pages, landed
workbook rows, membership and employee tables) into report tables, split by
recipient, with outbox rows instead of sent mail. Everything is a composable
``DataFrame -> DataFrame`` or ``Column -> Column`` function; the end-to-end
report jobs live in :mod:`dossier.plans` and the incremental variants in
:mod:`dossier.streaming`.
"""

__version__ = "0.1.0"
