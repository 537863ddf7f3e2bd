"""Track a table's current generation (version) and its synced readers using empty marker files.

File creation is atomic on every file system, whereas a directory rename is not. A table's current
generation is the highest number in its marker directory. The marker ``7-marts`` means that the
reader ``marts`` is synced to generation 7, and ``7.indexed`` means that the generation's index is
complete. Markers are never modified or deleted.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fxspark.session import create_empty_file, list_folder


@dataclass(frozen=True)
class Generations:
    spark: SparkSession
    folder: str

    def current(self) -> int:
        """Return the current generation, which is 0 until the first `advance`."""
        return max((int(name) for name in self._marks() if name.isdigit()), default=0)

    def advance(self) -> None:
        """Commit the next generation, which starts with no followers."""
        create_empty_file(self.spark, f"{self.folder}/{self.current() + 1}")

    def followers(self) -> list[str]:
        """Return the readers synced to the current generation, apart from pending outbox changes."""
        prefix = f"{self.current()}-"
        markers = sorted(self._marks())
        return [
            name.removeprefix(prefix) for name in markers if name.startswith(prefix)
        ]

    def add_follower(self, reader: str) -> None:
        create_empty_file(self.spark, f"{self.folder}/{self.current()}-{reader}")

    def is_indexed(self) -> bool:
        return f"{self.current()}.indexed" in self._marks()

    def mark_indexed(self) -> None:
        create_empty_file(self.spark, f"{self.folder}/{self.current()}.indexed")

    def _marks(self) -> list[str]:
        return list_folder(self.spark, self.folder)
