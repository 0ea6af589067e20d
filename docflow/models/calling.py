"""Calling a service from tasks: a budget of calls, growing waits between them, and one rate for the whole cluster."""

from __future__ import annotations

import math
import threading
import time
from bisect import insort
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

from pyspark import TaskContext

# Makes the call with this number, from 1, for a message. Gives (reply, error), or None if it cannot be made for now.
Endpoint = Callable[[Any, int], tuple[str | None, str | None] | None]
# A task takes no new requests while so many wait for a retry, which bounds its memory.
MAX_WAITING = 10_000
_MIN_PROBE_WAIT_SECONDS = 0.1


@dataclass(frozen=True)
class CallPolicy:
    """A request gets up to ``max_calls`` calls. After a failed one it waits, ``first_wait`` seconds at first.

    ``calls_per_second`` bounds all tasks of a job together, retries included.

    A ``probe`` is a cheap message that a working service always answers. It is sent after every failed call, to tell an
    outage from a bad request. If it fails too, the task waits until it is answered again, and then repeats the call at
    no cost to its budget. An outage of more than ``longest_outage`` seconds fails the task.
    """

    max_calls: int = 3
    first_wait: float = 1.0
    wait_factor: float = 2.0
    longest_wait: float = 300.0
    calls_per_second: float | None = None
    probe: str | None = None
    longest_outage: float = 900.0

    def __post_init__(self):
        if (
            self.max_calls < 1
            or min(self.first_wait, self.longest_outage) < 0
            or self.wait_factor < 1
        ):
            raise ValueError(
                "A request takes at least one call, and waits can be neither negative nor shrinking."
            )
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError("The rate of calls must be positive.")

    def wait_after(self, n_failed: int) -> float:
        """The seconds between a request's n-th failure and its next call."""
        return min(
            self.first_wait * self.wait_factor ** min(n_failed - 1, 64),
            self.longest_wait,
        )


class Request(NamedTuple):
    """A message that has had ``n_made`` calls, all failed, and may have ``n_allowed`` in all."""

    key: Any
    message: Any
    n_made: int
    n_allowed: int
    not_before: float = 0.0


class Call(NamedTuple):
    """What a request's call with this ``number`` gave. It has failed if there is no ``reply``."""

    key: Any
    number: int
    reply: str | None
    error: str | None


class Caller:
    """Makes the calls of one of ``n_tasks`` tasks, ``concurrency`` at a time.

    Tasks keep to a common rate without talking to each other: time is cut into one slot per allowed call, and the slots
    are dealt out to the tasks in turn.
    """

    def __init__(
        self, endpoint: Endpoint, policy: CallPolicy, concurrency: int, n_tasks: int
    ):
        self.endpoint = endpoint
        self.policy = policy
        self.concurrency = concurrency
        self.n_tasks = n_tasks
        self._slot = TaskContext.get().partitionId()
        self._lock = threading.Lock()
        self._gave_up: str | None = None

    def waves(self, portions: Iterable[Iterable[Request]]) -> Iterator[list[Call]]:
        """One call for every request of a portion, later one more for each that has failed and may go on, and so forth.

        While failed requests wait, the next portions go ahead. If an outage lasts too long, the calls that were made
        before it are still given, and only then is a ``ConnectionError`` raised.
        """
        portions, waiting = iter(portions), []
        with ThreadPoolExecutor(self.concurrency) as pool:
            while (due := _next_batch(waiting, portions)) is not None:
                made = list(
                    filter(
                        None,
                        (pool.map if self.concurrency > 1 else map)(self._call, due),
                    )
                )
                yield [call for call, _ in made]
                if self._gave_up:
                    raise ConnectionError(self._gave_up)
                if failed := [
                    again
                    for call, again in made
                    if call.reply is None and again.n_made < again.n_allowed
                ]:
                    insort(waiting, failed, key=_ready_at)

    def _call(self, request: Request) -> tuple[Call, Request] | None:
        _sleep_until(request.not_before)
        number = request.n_made + 1
        result = self._send(request.message, number)
        # Only one repeat is free, so that a request which itself brings the service down still uses up its budget.
        if result and result[0] is None and self._sit_out_outage():
            result = self._send(request.message, number)
        if result is None:
            return None
        again = request._replace(
            n_made=number, not_before=time.time() + self.policy.wait_after(number)
        )
        return Call(request.key, number, *result), again

    def _send(self, message: Any, number: int) -> tuple[str | None, str | None] | None:
        if self._gave_up:
            return None
        if rate := self.policy.calls_per_second:
            _sleep_until(self._next_slot(rate) / rate)
        return self.endpoint(message, number)

    def _sit_out_outage(self) -> bool:
        """Whether the service is down. If so, this returns only once it is back or has been given up."""
        if self.policy.probe is None:
            return False
        deadline = time.time() + self.policy.longest_outage
        for number in count(1):
            result = self._send(self.policy.probe, number)
            if result and result[0] is not None:
                return number > 1
            if result and time.time() >= deadline:
                self._gave_up = f"The service has been down for over {self.policy.longest_outage:g} s: {result[1]}"
            if result is None or self._gave_up:
                return True
            _sleep_until(
                min(
                    deadline,
                    time.time()
                    + max(self.policy.wait_after(number), _MIN_PROBE_WAIT_SECONDS),
                )
            )

    def _next_slot(self, rate: float) -> int:
        with self._lock:
            self._slot += self.n_tasks * max(
                1, math.ceil((time.time() * rate - self._slot) / self.n_tasks)
            )
            return self._slot


def _next_batch(
    waiting: list[list[Request]], portions: Iterator[Iterable[Request]]
) -> list[Request] | None:
    """Retries whose time has come, else a new portion, else the retries that are due first; None if nothing is left."""
    retries_first = waiting and (
        _ready_at(waiting[0]) <= time.time() or sum(map(len, waiting)) >= MAX_WAITING
    )
    if not retries_first and (portion := next(portions, None)) is not None:
        return [request for request in portion if request.n_made < request.n_allowed]
    return waiting.pop(0) if waiting else None


def _ready_at(requests: list[Request]) -> float:
    return max(request.not_before for request in requests)


def _sleep_until(moment: float) -> None:
    if (seconds := moment - time.time()) > 0:
        time.sleep(seconds)
