"""Test digests and narratives. The model, endpoint, API key and responses are fake."""

import io
import json
import re
import time
import urllib.request

import pytest

from settlewatch.monitoring.narrative import ChatModel, generate_narratives
from settlewatch.queries.monitoring.findings import anomaly_digest, anomaly_narrative
from tests.helpers import column

# The numbers expected after a finding's value in a digest, by rule.
EXPECTED_FIGURE_GETTERS = {
    "zscore": lambda finding: [finding["baseline_mean"], finding["zscore"]],
    "threshold": lambda finding: [finding["threshold"]],
    "low_volume": lambda finding: [10],
}


@pytest.mark.parametrize(("failures", "expected"), [(2, "All is well."), (3, None)])
def test_chat_model_retries_up_to_max_attempts(monkeypatch, failures, expected):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if len(requests) <= failures:
            raise TimeoutError
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "All is well."}}]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(time, "sleep", lambda seconds: None)
    model = ChatModel("https://model.invalid/chat", "small", api_key="not-a-key")

    assert model("Be brief.", "What happened?") == expected
    assert len(requests) == 3
    request_body = json.loads(requests[0].data)
    assert [message["content"] for message in request_body["messages"]] == [
        "Be brief.",
        "What happened?",
    ]
    assert requests[0].get_header("Authorization") == "Bearer not-a-key"
    assert "not-a-key" not in repr(model)


def test_discards_truncated_response(monkeypatch):
    truncated_response = {
        "choices": [{"message": {"content": "All is"}, "finish_reason": "length"}]
    }
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: io.StringIO(json.dumps(truncated_response)),
    )
    assert (
        ChatModel("https://model.invalid/chat", "small")("Be brief.", "What happened?")
        is None
    )


def test_falls_back_to_template_on_model_timeout(spark):
    summaries = spark.range(500).selectExpr(
        *[
            f"id AS {name}"
            for name in ("run_id", "run_date", "finding_count", "downstream_findings")
        ],
        *[f"'text' AS {name}" for name in ("origin_layer", "origin_metrics", "digest")],
    )
    narratives = generate_narratives(
        summaries,
        lambda system_prompt, user_prompt: time.sleep(3600),
        tasks=1,
        patience_seconds=0.5,
    )
    assert column(narratives, "narrated_by") == ["template"] * 500
