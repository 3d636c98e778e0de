"""Custom exceptions raised by the library."""


class HirehouseError(Exception):
    """Base exception for rejected requests and failed checks."""


class UnknownTableError(HirehouseError):
    """The table is not declared or does not exist in the store."""


class SchemaMismatchError(HirehouseError):
    """The data's columns or types do not match the target table's schema."""


class UnknownSnapshotError(HirehouseError):
    """The snapshot does not exist or is incomplete."""


class SnapshotExistsError(HirehouseError):
    """A snapshot with this id already exists."""


class VerificationError(HirehouseError):
    """Rows that were read back differ from the rows that were written."""
