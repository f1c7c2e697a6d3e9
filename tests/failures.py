"""Fault injection helpers that simulate a crash just before or after publishing."""

from __future__ import annotations

import itertools
from unittest import mock

from tallyhouse.sources.store import Draft


class SimulatedCrash(Exception):
    """Raised to simulate a crashed or killed process."""


def stopping_before_publish(after: int = 0):
    """Publish the first ``after`` releases, then crash once the next is written but not yet published."""
    original_publish = Draft.publish
    call_counter = itertools.count()

    def publish_or_crash(draft):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original_publish(draft)

    return mock.patch.object(Draft, "publish", publish_or_crash)


def stopping_after_publish():
    """Crash after the output is published but before the caller, such as a stream, records the commit."""
    original_publish = Draft.publish

    def publish_and_crash(draft):
        original_publish(draft)
        raise SimulatedCrash

    return mock.patch.object(Draft, "publish", publish_and_crash)
