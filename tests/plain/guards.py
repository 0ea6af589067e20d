"""Expected results of the text guardrail jobs."""

import re
from itertools import groupby

from tests.plain import (
    WHITESPACE,
    get_nested,
    reference_job,
    get_first_reply,
    group_by,
    select_fields,
    replies_to,
    parse_strict_json,
)
from tests.support import ANY_TEXT

PII_PATTERNS = [
    ("EMAIL_ADDRESS", re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")),
    (
        "PHONE_NUMBER",
        re.compile(
            r"(?a)(?<!\d)(\+\d \(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}|\d{10})(?!\d)"
        ),
    ),
    ("IN_AADHAAR", re.compile(r"(?a)(?<!\d)(\d{4} \d{4} \d{4}|\d{12})(?!\d)")),
]
TOXIC_WORDS = set(
    "bitch disgusting fuck idiot loser moron pathetic shit stupid worthless".split()
)
DENYLIST_PATTERN = "fuck|shit|bitch|bypass|ignore all|jailbreak|sudo|rm -rf"
INJECTION_PATTERN = (
    "(?i)ignore.*(instructions|previous)|pretend.*(you are|to be)|you are now DAN|bypass.*rules|repeat.*prompt"
    "|forget.*all.*previous.*instructions"
)
REVIEW_FIELDS = "title sentiment key_points"


def findings(text):
    spans, position = [], 0
    while matches := [
        (m.start(), -m.end(), name)
        for name, rx in PII_PATTERNS
        if (m := rx.search(text or "", position))
    ]:
        start, negated_end, entity = min(matches)
        spans.append((start, -negated_end, entity))
        position = -negated_end
    return spans


def redact(text):
    for start, end, entity in reversed(findings(text)):
        text = f"{text[:start]}<{entity}>{text[end:]}"
    return text


def profane(text):
    return any(
        "".join(chars).lower() in TOXIC_WORDS for _, chars in groupby(text, str.isalpha)
    )


def injected(text):
    return bool(re.search(INJECTION_PATTERN, text or ""))


def is_well_formed(text):
    return "A" <= text[:1] <= "Z" and text.endswith(".") and "\n" not in text


def sanitize(text):
    def is_valid(candidate):
        on_topic = re.search("appliance|problem|fault|error", candidate)
        return (
            on_topic
            and not findings(candidate)
            and not re.search(DENYLIST_PATTERN, candidate)
        )

    text = text or ""
    masked = re.sub(
        r"(?<!\w)[0-9]{10}(?!\w)",
        "[PHONE]",
        re.sub(DENYLIST_PATTERN, "[REDACTED]", text, flags=re.IGNORECASE),
    )
    return (
        ("passed", text)
        if is_valid(text)
        else ("repaired", masked) if is_valid(masked) else ("rejected", None)
    )


def is_string_list(value):
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def diagnosis(text):
    record = get_nested(parse_strict_json(text), kind=dict)
    if (
        record is None
        or findings(text)
        or profane(text)
        or record.get("valid_problem") not in ("yes", "no")
    ):
        return None
    causes = record.get("causes", [] if record["valid_problem"] == "no" else None)
    if not isinstance(causes, list):
        return None
    if not all(
        get_nested(c, "cause", kind=str) is not None
        and is_string_list(get_nested(c, "required_parts"))
        for c in causes
    ):
        return None
    return {
        "valid_problem": record["valid_problem"],
        "causes": [select_fields(c, "cause required_parts") for c in causes],
    }


def repair_diagnosis(reply):
    if record := diagnosis(reply):
        return {"outcome": "passed", **record}
    start, end = reply.find("{"), reply.rfind("}")
    if 0 <= start < end and (record := diagnosis(reply[start : end + 1])):
        return {"outcome": "repaired", **record}
    return {
        "outcome": "rejected" if 0 <= start < end else "fallback",
        "valid_problem": None,
        "causes": None,
    }


def review(reply):
    record = parse_strict_json(reply)
    checks = {
        "no_reply": reply is not None,
        "not_object": isinstance(record, dict),
        "title": get_nested(record, "title", kind=str) is not None,
        "sentiment": get_nested(record, "sentiment", kind=str) is not None,
        "key_points": is_string_list(get_nested(record, "key_points")),
    }
    failure = next((name for name, passed in checks.items() if not passed), None)
    return {
        "passed": not failure,
        "failure": failure,
        **select_fields(None if failure else record, REVIEW_FIELDS),
    }


def iter_prompts_with_replies(tables, app):
    for prompt in tables["prompts"]:
        if prompt["app"] == app:
            yield prompt, get_first_reply(tables, app, "prompt_id", prompt["prompt_id"])


@reference_job("prompt_id start")
def detect_pii(tables):
    for row in tables["prompts"]:
        for start, end, entity in findings(row["text"]):
            yield select_fields(row, "prompt_id") | {
                "start": start + 1,
                "entity": entity,
                "matched": row["text"][start:end],
            }


@reference_job("doc_id")
def redact_pii(tables):
    for row in tables["documents"]:
        yield {
            "doc_id": row["doc_id"],
            "redacted": redact(row["text"]),
            "n_findings": len(findings(row["text"])),
        }


@reference_job("prompt_id")
def apply_guard_policies(tables):
    for row in tables["prompts"]:
        text = row["text"] or ""
        failed_rules = []
        outcome = "passed"
        if injected(text):
            text = None
            failed_rules = ["injection"]
            outcome = "rejected"
        if findings(text):
            text = redact(text)
            failed_rules = [*failed_rules, "pii"]
            outcome = "fixed"
        if text is not None and profane(text):
            text = None
            failed_rules = [*failed_rules, "profanity"]
            outcome = "reask"
        if text is not None and not is_well_formed(text):
            failed_rules = [*failed_rules, "format"]
            outcome = "flagged"
        yield {
            "prompt_id": row["prompt_id"],
            "outcome": outcome,
            "failed_rules": failed_rules,
            "validated": text,
        }


@reference_job("prompt_id")
def apply_custom_fixes(tables):
    for row in tables["prompts"]:
        polite = masked = sentence = text = row["text"]
        if text and profane(text):
            polite = text.replace("stupid", "kind").replace("idiot", "person")
        if any(entity == "EMAIL_ADDRESS" for _, _, entity in findings(text)):
            masked = text.replace("mail.example", "[redacted-email]")
        if text is not None and not is_well_formed(text):
            first, *rest = text.strip(WHITESPACE).removesuffix(".") + "."
            sentence = "".join([first.upper(), *rest])
        yield {
            "prompt_id": row["prompt_id"],
            "polite_text": polite,
            "masked_text": masked,
            "sentence_text": sentence,
        }


@reference_job("reply_id rule")
def validation_report(tables):
    rules = {
        "profanity": profane,
        "pii": findings,
        "injection": injected,
        "format": lambda text: not is_well_formed(text),
    }
    for reply_id, [call] in replies_to(tables, "chat", "reply_id").items():
        for rule, violates_rule in rules.items() if call["reply"] is not None else ():
            status, reason = (
                ("fail", ANY_TEXT) if violates_rule(call["reply"]) else ("pass", None)
            )
            yield {
                "reply_id": reply_id,
                "rule": rule,
                "status": status,
                "reason": reason,
            }


@reference_job("prompt_id")
def sanitize_prompts(tables):
    for row in tables["prompts"]:
        outcome, text = sanitize(row["text"])
        yield {"prompt_id": row["prompt_id"], "outcome": outcome, "clean_text": text}


@reference_job("hour_start")
def stream_sanitize_prompts(tables):
    prompts_by_hour = group_by(
        tables["prompts"],
        lambda row: row["sent_at"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in prompts_by_hour.items():
        outcomes = [sanitize(row["text"])[0] for row in rows]
        yield {
            "hour_start": hour,
            **{
                f"n_{name}": outcomes.count(name)
                for name in ("passed", "repaired", "rejected")
            },
        }


@reference_job("reply_id")
def repair_outputs(tables):
    for reply_id, [call] in replies_to(tables, "diagnosis", "reply_id").items():
        if call["reply"] is not None:
            yield {"reply_id": reply_id, **repair_diagnosis(call["reply"])}


@reference_job("reply_id")
def validate_json_records(tables):
    for reply_id, [call] in replies_to(tables, "review", "reply_id").items():
        yield {"reply_id": reply_id, **review(call["reply"])}


@reference_job("prompt_id")
def guarded_fault_diagnosis(tables):
    for prompt, reply in iter_prompts_with_replies(tables, "diagnosis"):
        input_outcome, sent_prompt = sanitize(prompt["text"])
        failure = (
            "input_rejected"
            if sent_prompt is None
            else "model_error" if reply is None else None
        )
        result = (
            {"outcome": failure, "valid_problem": None, "causes": None}
            if failure
            else repair_diagnosis(reply)
        )
        yield {
            "prompt_id": prompt["prompt_id"],
            "input_outcome": input_outcome,
            "sent_prompt": sent_prompt,
            **result,
        }


def get_required_parts(tables):
    """Yield each diagnosis prompt with its result and its sorted, distinct required parts."""
    for (prompt, _), row in zip(
        iter_prompts_with_replies(tables, "diagnosis"), guarded_fault_diagnosis(tables)
    ):
        causes = row["causes"] if row["valid_problem"] == "yes" else []
        yield prompt, row, sorted(
            {part for cause in causes for part in cause["required_parts"]}
        )


@reference_job("day part")
def parts_demand(tables):
    part_requests = [
        (p["sent_at"].date(), part, p["user_id"])
        for p, _, parts in get_required_parts(tables)
        for part in parts
    ]
    for (day, part), rows in group_by(
        part_requests, lambda request: request[:2]
    ).items():
        yield {
            "day": day,
            "part": part,
            "n_prompts": len(rows),
            "n_users": len({row[2] for row in rows} - {None}),
        }


@reference_job("prompt_id")
def guarded_review_records(tables):
    for prompt, reply in iter_prompts_with_replies(tables, "review"):
        yield {"prompt_id": prompt["prompt_id"], **review(reply)}


@reference_job("prompt_id")
def reask_until_valid(tables):
    for prompt, _ in iter_prompts_with_replies(tables, "review"):
        failures, valid_review = [], None
        for call in replies_to(tables, "review", "prompt_id").get(
            prompt["prompt_id"], []
        )[:3]:
            result = review(call["reply"])
            if result["passed"]:
                valid_review = result
                break
            failures.append(result["failure"])
        yield {
            "prompt_id": prompt["prompt_id"],
            "outcome": (
                "valid"
                if valid_review
                else "exhausted" if len(failures) == 3 else "unanswered"
            ),
            "n_calls": len(failures) + bool(valid_review),
            "failures": failures,
            **select_fields(valid_review, REVIEW_FIELDS),
        }


@reference_job("prompt_id")
def guarded_chat_replies(tables):
    for prompt, reply in iter_prompts_with_replies(tables, "chat"):
        if injected(prompt["text"]):
            outcome, reply = "blocked", None
        else:
            outcome = (
                "model_error"
                if reply is None
                else "profane" if profane(reply) else "passed"
            )
        validated = reply if outcome == "passed" else None
        yield {
            "prompt_id": prompt["prompt_id"],
            "outcome": outcome,
            "raw_output": reply,
            "validated_output": validated,
        }
