"""Job metrics reporting: each report is logged as one line of JSON on the ``fleetgrain`` logger."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

LOGGER = logging.getLogger("fleetgrain")

_listeners: ContextVar[tuple[list[dict], ...]] = ContextVar("listeners", default=())


def report(topic: str, **figures: object) -> None:
    """Log named metrics. Handlers can also read the log record's ``topic`` and ``figures`` attributes."""
    LOGGER.info(
        "%s %s",
        topic,
        json.dumps(figures, ensure_ascii=False),
        extra={"topic": topic, "figures": figures},
    )
    for reports in _listeners.get():
        reports.append({"topic": topic, "figures": figures})


@contextmanager
def collected_reports() -> Iterator[list[dict]]:
    """Yield a list that captures every report emitted in this context, regardless of logging configuration."""
    reports: list[dict] = []
    token = _listeners.set((*_listeners.get(), reports))
    try:
        yield reports
    finally:
        _listeners.reset(token)
