"""Call a chat model from Spark tasks."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallybox.functions.text import ColumnOrName
from tallybox.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maps (instructions, prompt) to a reply. Must be picklable and raise OSError if the request fails.
ChatModel = Callable[[str, str], str | None]

_RESPONSE_TYPE = pa.struct({"reply": pa.string(), "error": pa.string()})
_RETRYABLE_STATUSES = frozenset({408, 429, 500, 502, 503, 504})


@dataclass(frozen=True)
class ChatEndpoint:
    """A :data:`ChatModel` backed by an HTTP endpoint compatible with the chat completions API."""

    url: str
    model: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    temperature: float = 0.0
    attempts: int = 4
    first_pause_seconds: float = 2.0
    timeout_seconds: float = 120.0

    def __call__(self, instructions: str, prompt: str) -> str | None:
        messages = [
            {"role": "system", "content": instructions},
            {"role": "user", "content": prompt},
        ]
        body = json.dumps(
            {"model": self.model, "temperature": self.temperature, "messages": messages}
        )
        request = urllib.request.Request(
            self.url,
            body.encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if (
                    isinstance(error, urllib.error.HTTPError)
                    and error.code not in _RETRYABLE_STATUSES
                ):
                    raise
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> str | None:
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            try:
                return json.load(response)["choices"][0]["message"]["content"]
            except (ValueError, LookupError, TypeError) as error:
                raise OSError(
                    f"the response is no chat completion: {error!r}"
                ) from error


def call_model(
    model: ChatModel, instructions: ColumnOrName, prompt: ColumnOrName
) -> Column:
    """Call the model for each row and return a struct with its ``reply``, or the ``error`` if the call failed.

    Each task sends one request at a time, so the number of tasks limits request concurrency.
    """

    def get_response(request: tuple[str, str]) -> dict:
        try:
            return {"reply": model(*request)}
        except OSError as error:
            return {"error": str(error)}

    @F.arrow_udf(from_arrow_type(_RESPONSE_TYPE))
    def chat_udf(system: pa.Array, user: pa.Array) -> pa.Array:
        return pa.array(
            map(get_response, zip(system.to_pylist(), user.to_pylist(), strict=True)),
            _RESPONSE_TYPE,
        )

    return chat_udf.asNondeterministic()(instructions, prompt)
