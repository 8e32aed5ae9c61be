"""Connected components of documents' links."""

from __future__ import annotations

from functools import partial

from hexsignal.llm.shared import stored
from hexsignal.operators import components as graph

components = partial(graph.components, store=stored)
