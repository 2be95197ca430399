"""Clinical and occupational-health data lake jobs for PySpark."""

from clinlake.contracts import Contracts, Entity, load_contracts
from clinlake.run import Run
from clinlake.session import build_session

__all__ = ["Contracts", "Entity", "Run", "build_session", "load_contracts"]
