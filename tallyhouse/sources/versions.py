"""The build log: one small JSON record for every version of every table and view."""

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from tallyhouse.functions.times import utc_now
from tallyhouse.sources.files import Folder


class CheckpointMismatch(RuntimeError):
    """A table was filled by a stream with another checkpoint."""


class Batch(NamedTuple):
    """A micro-batch identifier. Its ``number`` is only meaningful within a single checkpoint."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a table or view, including its data paths and inputs.

    ``parts`` are Parquet directories, oldest first; a view has none.
    ``row_count`` is None if determining it would require a scan. ``computed`` holds the SQL for
    computed columns, which are not stored but added when the table is read through the catalog.
    """

    name: str
    number: int
    updated_at: str = field(default_factory=lambda: utc_now().isoformat())
    row_count: int | None = None
    code_version: str | None = None
    inputs: dict[str, str] = field(default_factory=dict)
    figures: dict[str, int] = field(default_factory=dict)
    batch: Batch | None = None
    schema: dict | None = None
    computed: dict[str, str] = field(default_factory=dict)
    layout: dict = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)

    @property
    def base(self) -> str:
        """The directory of the table's last full write."""
        return self.parts[0]

    @property
    def deltas(self) -> list[str]:
        """The directories written since the base: appends, or upserts if ``key`` is set."""
        return self.parts[1:]

    def has_batch(self, batch: Batch | None) -> bool:
        """Return whether this version already includes the given micro-batch."""
        if batch is None or self.batch is None:
            return False
        if batch.stream_id != self.batch.stream_id:
            raise CheckpointMismatch(
                f"{self.name} was filled from another checkpoint, so it is unknown which input it"
                " holds. Restore that checkpoint, or start the stream on a new output folder."
            )
        return batch.number <= self.batch.number


class VersionLog:
    """The version history of one table or view, numbered consecutively from 1."""

    def __init__(self, folder: Folder, name: str, subfolder: str = "log"):
        self._folder = folder
        self._name = name
        self._home = f"{table_folder(name)}/{subfolder}"

    def get(self, number: int) -> Version:
        """Read the version with the given number."""
        fields = json.loads(self._folder.read_text(self._record(number)))
        return Version(
            **fields | {"batch": fields["batch"] and Batch(*fields["batch"])}
        )

    def latest(self) -> Version | None:
        """Return the latest version, if any, using binary search to avoid listing a long log."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(self._record(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        count = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self.get(count) if count else None

    def add(self, previous: Version | None, **fields) -> Version:
        """Commit the version after ``previous``; raise ``FileExistsError`` on a write conflict."""
        version = Version(self._name, previous.number + 1 if previous else 1, **fields)
        self._folder.create_text(
            self._record(version.number), json.dumps(asdict(version))
        )
        return version

    def _record(self, number: int) -> str:
        return f"{self._home}/{number:010d}.json"


def table_folder(name: str) -> str:
    """Return the warehouse-relative directory for the log and data of ``namespace.table``."""
    return name.replace(".", "/")
