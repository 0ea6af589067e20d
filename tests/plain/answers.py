"""Expected results of the retrieval and question answering jobs, computed by brute-force search."""

import math
import re
from functools import cache

import numpy as np

from tests.plain import (
    WHITESPACE,
    index_by,
    get_nested,
    reference_job,
    get_first_reply,
    group_by,
    is_blank,
    select_fields,
    replies_to,
    split_sentences,
)
from tests.plain.corpus import (
    build_corpus_index,
    files,
    reopen_or_rebuild_index,
    split,
    vector,
    match_embedding,
)
from tests.plain.guards import injected, redact
from tests.support import ANY_TEXT, Satisfies

NO_CONTEXT_MESSAGE = "No relevant context found."


def usable(embedding):
    return (
        embedding is not None
        and len(embedding) == 64
        and np.isfinite(np.array(embedding, float)).all()
    )


def distance(left, right):
    return float(np.square(np.subtract(left, right)).sum())


@cache
def asked(tables):
    """Return each non-blank question, oldest first, with its five nearest chunks and its recorded reply."""
    valid_chunks = [
        row
        for row in tables["collection_chunks"]
        if row["text"] is not None and usable(row["embedding"])
    ]
    collections = group_by(valid_chunks, lambda row: row["collection"])
    results = []
    for question in sorted(
        tables["questions"], key=lambda row: (row["asked_at"], row["query_id"])
    ):
        if not is_blank(question["question"]):
            chunks = (
                collections[question["collection"]]
                if usable(question["embedding"])
                else []
            )
            hits = [
                chunk
                | {"distance": distance(chunk["embedding"], question["embedding"])}
                for chunk in chunks
            ]
            hits.sort(key=lambda hit: (hit["distance"], hit["chunk_id"]))
            results.append(
                (
                    question,
                    hits[:5],
                    get_first_reply(tables, "answer", "query_id", question["query_id"]),
                )
            )
    return results


def above(hits, threshold):
    return [hit for hit in hits if 1 - hit["distance"] >= threshold]


def build_context(hits):
    return "\n\n".join(hit["text"] for hit in hits)


def match_prompt(context, question):
    pattern = f"(?s).*{re.escape(context)}.*{re.escape(question['question'])}.*Answer:"
    return Satisfies(
        lambda prompt: re.fullmatch(pattern, prompt), "context, question and cue"
    )


def strip_prompt_echo(reply):
    return reply and reply.split("Answer:")["Answer:" in reply].strip(WHITESPACE)


def sessions(tables):
    """Group question and answer turns by session, in chronological order."""
    turns = [
        question
        | {
            "hits": above(hits, 0.2),
            "answer": reply if above(hits, 0.2) else NO_CONTEXT_MESSAGE,
        }
        for question, hits, reply in asked(tables)
    ]
    return group_by(
        turns,
        lambda turn: (
            turn["session_id"],
            turn["session_id"] is None and turn["query_id"],
        ),
    ).values()


@reference_job("query_id")
def answer_questions_simple(tables):
    for question, hits, reply in asked(tables):
        context = build_context(above(hits[:3], 0))
        answer = (
            reply if context else "No relevant context found to answer the question."
        )
        yield {
            "query_id": question["query_id"],
            "context": context,
            "prompt": match_prompt(context, question) if context else None,
            "answer": answer,
            "model_failed": answer is None,
        }


@reference_job("query_id")
def build_answer_prompts(tables):
    for question, hits, _ in asked(tables):
        if relevant_hits := above(hits[:3], 0):
            prompt = match_prompt(build_context(relevant_hits), question)
            yield {
                "query_id": question["query_id"],
                "n_hits": len(relevant_hits),
                "context": build_context(relevant_hits),
                "prompt": prompt,
            }


@reference_job("query_id")
def answer_with_citations(tables):
    for turns in sessions(tables):
        for turn_number, turn in enumerate(turns, 1):
            sources = [
                {
                    "source": next(
                        name
                        for name in (hit["source_file"], hit["source"], "unknown")
                        if name is not None
                    ),
                    "page": "unknown" if hit["page"] is None else str(hit["page"]),
                    "score": 1 - hit["distance"],
                    "preview": hit["text"][:120] + "...",
                }
                for hit in turn["hits"]
            ]
            answer = turn["answer"]
            if sources and answer is not None:
                answer += "\n\nCitations:"
                answer += "".join(
                    f"\n[{i}] {s['source']} (page {s['page']})"
                    for i, s in enumerate(sources, 1)
                )
            yield select_fields(turn, "query_id session_id") | {
                "turn": turn_number,
                "answer": answer,
                "sources": sources,
            }


@reference_job("query_id")
def question_history(tables):
    for turns in sessions(tables):
        for turn_number, turn in enumerate(turns, 1):
            history = [
                select_fields(entry, "question answer") for entry in turns[:turn_number]
            ]
            yield select_fields(turn, "query_id session_id") | {
                "turn": turn_number,
                "history": history,
            }


@reference_job("session_id")
def stream_answer_sessions(tables):
    for turns in sessions(tables):
        if turns[0]["session_id"] is not None:
            yield {
                "session_id": turns[0]["session_id"],
                "n_turns": len(turns),
                "n_without_hits": sum(not turn["hits"] for turn in turns),
                "mean_confidence": sum(
                    1 - turn["hits"][0]["distance"] for turn in turns if turn["hits"]
                )
                / len(turns),
                "last_query_id": turns[-1]["query_id"],
                "last_answer": turns[-1]["answer"],
            }


@reference_job("query_id rank")
def answer_with_hit_report(tables):
    for question, hits, reply in asked(tables):
        for rank, hit in enumerate(hits[:3], 1):
            yield select_fields(hit, "chunk_id page source") | {
                "query_id": question["query_id"],
                "rank": rank,
                "score": hit["distance"],
                "preview": hit["text"][:200] + "..." * (len(hit["text"]) > 200),
                "labelled_text": f"[Rank: {rank} | Score: {hit['distance']:.4f}] {hit['text']}",
                "answer": reply,
            }


@reference_job("query_id")
def guarded_question_answering(tables):
    for question, hits, reply in asked(tables):
        hits = above(hits, 0.2)
        safe_hits = [hit for hit in hits if not injected(hit["text"])]
        if injected(question["question"]):
            result = "blocked", 0, 0, None, None
        elif not safe_hits:
            result = "no_context", 0, len(hits), "", NO_CONTEXT_MESSAGE
        else:
            outcome = "model_error" if reply is None else "answered"
            result = (
                outcome,
                len(safe_hits),
                len(hits) - len(safe_hits),
                redact(build_context(safe_hits)),
                redact(reply),
            )
        yield select_fields(question, "query_id") | dict(
            zip(("outcome", "n_hits", "n_dropped", "context", "answer"), result)
        )


@cache
def cleaned_chunks(tables):
    """Clean and chunk each collection's top-level text files, ordering the chunks by path and position."""
    chunks = {}
    for file in sorted(files(tables), key=lambda file: file["path"]):
        if file["top"] and file["file_type"] == "txt" and file["pages"]:
            cleaned = re.sub(
                r"[^\0-\x7f]+", " ", " ".join(file["pages"][0].split())
            ).strip(" ")
            chunks.setdefault(file["collection"], []).extend(split(cleaned, 500, 100))
    return chunks


@reference_job("query_id")
def answer_from_text_folders(tables):
    for question, _, reply in asked(tables):
        chunks = cleaned_chunks(tables).get(question["collection"], [])
        top_chunks = sorted(
            chunks,
            key=lambda chunk: distance(vector(chunk), vector(question["question"])),
        )[:3]
        answer = strip_prompt_echo(reply)
        yield {
            "query_id": question["query_id"],
            "n_hits": len(top_chunks),
            "context": "\n\n".join(top_chunks),
            "answer": answer,
        }


@reference_job("query_id rank")
def search_corpus_index(tables):
    index = sorted(
        build_corpus_index(tables), key=lambda row: (row["path"], row["chunk_index"])
    )
    collections = group_by(index, lambda row: row["collection"])
    for question, _, _ in asked(tables):
        query_vector = vector(question["question"])
        chunks = collections[question["collection"]]
        hits = [
            chunk | {"distance": distance(vector(chunk["text"]), query_vector)}
            for chunk in chunks
        ]
        for rank, hit in enumerate(
            sorted(hits, key=lambda hit: hit["distance"])[:5], 1
        ):
            display_fields = {
                "rank": rank,
                "labelled_text": f"[Score: {hit['distance']:.4f}] {hit['text']}",
            }
            yield select_fields(question, "query_id") | select_fields(
                hit, "path chunk_index page distance"
            ) | display_fields


@reference_job("query_id")
def answer_from_repaired_index(tables):
    repairs = index_by(reopen_or_rebuild_index(tables), "collection")
    chunk_texts = {
        (row["path"], row["chunk_index"]): row["text"]
        for row in build_corpus_index(tables)
    }
    rebuilt_hits_by_query = group_by(
        search_corpus_index(tables), lambda hit: hit["query_id"]
    )
    for question, hits, reply in asked(tables):
        if (
            outcome := get_nested(repairs, question["collection"], "outcome")
        ) != "kept":
            rebuilt_hits = rebuilt_hits_by_query[question["query_id"]]
            hits = [
                hit
                | {
                    "source": hit["path"],
                    "text": chunk_texts[hit["path"], hit["chunk_index"]],
                }
                for hit in rebuilt_hits
            ]
        yield {
            "query_id": question["query_id"],
            "outcome": outcome,
            "n_hits": len(hits[:3]),
            "sources": [
                select_fields(hit, "source chunk_index page")
                | {"score": hit["distance"]}
                for hit in hits[:3]
            ],
            "context": "\n".join(hit["text"] for hit in hits[:3]),
            "answer": reply if hits else None,
        }


@reference_job("query_id")
def answer_from_built_index(tables):
    index = sorted(
        build_corpus_index(tables), key=lambda row: (row["path"], row["chunk_index"])
    )
    collections = group_by(index, lambda row: row["collection"])
    for question, _, reply in asked(tables):
        query_vector, hits = vector(question["question"]), []
        for chunk in collections[question["collection"]]:
            cosine = (
                vector(chunk["text"])
                @ query_vector
                / np.linalg.norm(query_vector)
                / np.linalg.norm(vector(chunk["text"]))
            )
            display_fields = {"score": cosine, "preview": chunk["text"][:120] + "..."}
            hits.append(select_fields(chunk, "path chunk_index page") | display_fields)
        sources = [
            hit
            for hit in sorted(hits, key=lambda hit: -round(hit["score"], 9))[:5]
            if hit["score"] >= 0.2
        ]
        citations = [
            f"\n[{i}] {hit['path'].split('/')[-1]} (page {'unknown' if hit['page'] is None else hit['page']})"
            for i, hit in enumerate(sources, 1)
        ]
        cited_answer = (
            None if reply is None else f"{reply}\n\nCitations:{''.join(citations)}"
        )
        yield select_fields(question, "query_id") | {
            "embedding": match_embedding(question["question"]),
            "sources": sources,
            "confidence": max((hit["score"] for hit in sources), default=0.0),
            "answer": cited_answer if sources else NO_CONTEXT_MESSAGE,
        }


@reference_job("item_id rank")
def match_whole_documents(tables):
    documents = sorted(
        (row for row in tables["documents"] if not is_blank(row["text"])),
        key=lambda row: row["doc_id"],
    )
    embeddings = np.array([vector(row["text"]) for row in documents])
    for item in tables["benchmark"]:
        if not is_blank(item["text"]):
            scores = np.square(embeddings - vector(item["text"])).sum(axis=1)
            for rank, i in enumerate(np.argsort(scores, kind="stable")[:3], 1):
                text = documents[i]["text"]
                yield select_fields(item, "item_id") | {
                    "rank": rank,
                    "doc_id": documents[i]["doc_id"],
                    "score": float(scores[i]),
                    "length": len(text),
                    "topic": re.search(f"[^{WHITESPACE}]+", text)[0],
                }


@reference_job("prompt_id")
def generate_answers(tables):
    first_calls = index_by(
        sorted(tables["model_replies"], key=lambda call: -call["reply_id"]), "prompt_id"
    )
    for prompt in tables["prompts"]:
        reply = (
            None
            if is_blank(prompt["text"])
            else get_nested(first_calls.get(prompt["prompt_id"]), "reply")
        )
        yield select_fields(prompt, "prompt_id") | {
            "completion": reply,
            "error": ANY_TEXT if reply is None else None,
        }


@reference_job("query_id")
def summarize_answers(tables):
    for query_id, calls in replies_to(tables, "answer", "query_id").items():
        if query_id is not None and (answer := strip_prompt_echo(calls[0]["reply"])):
            summary, method = (
                (extract_central_sentences(answer), "key_sentences")
                if split_sentences(answer)[2:]
                else (answer, "unchanged")
            )
            yield {
                "query_id": query_id,
                "answer": answer,
                "summary": summary,
                "method": method,
                "error": None,
            }


def extract_central_sentences(text):
    words = {
        sentence: set(
            "".join(c if c.isalpha() else " " for c in sentence).lower().split()
        )
        for sentence in split_sentences(text)
    }

    def score_sentence(sentence):
        overlap = sum(
            min(len(word), 8)
            for other in words.keys() - {sentence}
            for word in words[sentence] & words[other]
        )
        return overlap / math.sqrt(len(words[sentence])) if words[sentence] else -1

    top_sentences = sorted(words, key=score_sentence, reverse=True)[:2]
    return " ".join(sentence for sentence in words if sentence in top_sentences)
