"""Key columns that identify a time series."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

LINK = ("phub", "cmts", "macdomain")
DIRECTED_LINK_KEYS = ("direction", *LINK)
LABELLED_LINK_KEYS = ("cbu", *LINK)
FOLDER_KEYS = ("folder",)
# Label for outputs that are not specific to a business unit.
ANY_UNIT = "all"

DOWNSTREAM = "downstream"
DIRECTIONS = (DOWNSTREAM, "upstream")


class Link(NamedTuple):
    """A link's key: hub, device and MAC domain. The business unit, ``cbu``, is only a label."""

    phub: str
    cmts: str
    macdomain: str

    def matches(self) -> Column:
        """Return a filter for this link's rows, sensitive to case, whitespace and Unicode form."""
        return (
            (col("phub") == self.phub)
            & (col("cmts") == self.cmts)
            & (col("macdomain") == self.macdomain)
        )
