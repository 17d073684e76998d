"""Exceptions that identify missing or invalid inputs."""


class InputError(Exception):
    """An input is missing or unusable, and the job stopped before publishing anything from it."""


class UnusableFilesError(InputError):
    """Files are missing or unreadable. ``report`` points to a Parquet table of them all that persists after the run."""

    def __init__(self, message: str, report: str):
        super().__init__(message)
        self.report = report
