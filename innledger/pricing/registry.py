"""File-based registry of versioned price models. The latest version is the current model."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from operator import call

from innledger.operators.features import TARGET
from innledger.session import map_concurrently
from innledger.storage import Location
