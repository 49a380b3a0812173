"""User-defined reports, stored in a folder as ``<name>.sql`` files with ``:name`` parameter markers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.catalog import run_select
from skyledger.sources.folders import Folder

SQL_SUFFIX = ".sql"

_COMMENT_OR_QUOTED = re.compile(
    r"""--[^\n]*|/\*.*?\*/|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`""", re.DOTALL
)
_PARAM_MARKER = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")


@dataclass(frozen=True)
class SqlReport:
    """A parameterized query over the published tables. Values are bound, never interpolated into the SQL."""

    name: str
    text: str

    @property
    def parameters(self) -> list[str]:
        """The sorted names of the query's parameter markers."""
        return sorted(
            set(_PARAM_MARKER.findall(_COMMENT_OR_QUOTED.sub(" ", self.text)))
        )

    def run(self, spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
        """Run the report. Raise ``ValueError`` for missing or unknown parameters, or a non-query statement."""
        if unknown := sorted(values.keys() - self.parameters):
            raise ValueError(f"{self.name} has no parameter {', '.join(unknown)}")
        if missing := sorted(self.parameters - values.keys()):
            raise ValueError(f"{self.name} needs a value for {', '.join(missing)}")
        return run_select(spark, self.text, values)

    def run_sorted(
        self, spark: SparkSession, values: Mapping[str, object]
    ) -> DataFrame:
        """Delegate to :meth:`run`, since the query's own ``ORDER BY`` defines the display order."""
        return self.run(spark, values)


def file_report_names(folder: Folder) -> list[str]:
    """Return the sorted names of the SQL reports currently in ``folder``."""
    return sorted(
        name.removesuffix(SQL_SUFFIX)
        for name in folder.names()
        if name.endswith(SQL_SUFFIX)
    )


def read_file_report(folder: Folder, name: str) -> SqlReport:
    """Load the named report from the current contents of its SQL file."""
    return SqlReport(name, (folder / f"{name}{SQL_SUFFIX}").read_text())
