"""The three kinds of file in a link's folder."""

from typing import NamedTuple


class FileKind(NamedTuple):
    """A file kind and the input table containing the lines of all saved files of that kind."""

    name: str
    table: str

    @property
    def subfolder(self) -> str:
        """The subfolder for this file kind, relative to the link's folder."""
        return f"_{self.name}"


HISTORIES = FileKind("actual", "saved_histories")
FORECASTS = FileKind("predict", "issued_forecasts")
CAPACITIES = FileKind("capacity", "saved_capacities")
KINDS = (HISTORIES, FORECASTS, CAPACITIES)
