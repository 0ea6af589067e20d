"""Batch jobs. Each takes a SparkSession and an input directory, composes operators, and returns its result."""

from docflow.plans import (
    answering,
    assistants,
    catalog,
    indexing,
    learning,
    metadata,
    objects,
    processing,
)

JOBS = (
    indexing.build_corpus_index,
    indexing.append_files_to_index,
    indexing.replace_index_with_upload,
    indexing.reopen_or_rebuild_index,
    indexing.reembed_stored_index,
    indexing.build_pdf_collections,
    indexing.add_to_collections,
    indexing.audit_index,
    indexing.index_redacted_uploads,
    answering.answer_from_built_index,
    answering.answer_from_repaired_index,
    answering.answer_from_text_folders,
    answering.answer_questions_simple,
    answering.answer_with_sources,
    answering.answer_with_citations,
    answering.answer_with_hit_report,
    answering.guarded_question_answering,
    answering.question_history,
    answering.build_answer_prompts,
    answering.generate_answers,
    answering.strip_echoed_prompts,
    answering.summarize_answers,
    assistants.guarded_fault_diagnosis,
    assistants.parts_demand,
    assistants.guarded_review_records,
    assistants.reask_until_valid,
    assistants.guarded_chat_replies,
    assistants.retry_failed_model_calls,
    learning.flag_toxic_sentences,
    learning.score_jailbreak,
    learning.learn_document_classifier,
    learning.predict_required_parts,
    learning.learn_name_tagger,
    catalog.admit_uploads,
    catalog.register_uploads,
    catalog.enqueue_finished_uploads,
    catalog.maintain_upload_catalog,
    catalog.requeue_failed_uploads,
    catalog.delete_uploads,
    catalog.delete_from_live_catalog,
    catalog.upload_status,
    catalog.upload_status_history,
    catalog.list_user_uploads,
    catalog.recent_uploads,
    catalog.reconcile_uploads_with_store,
    catalog.approximate_processing_times,
    catalog.import_catalog,
    catalog.list_users,
    catalog.apply_user_changes,
    catalog.erase_deleted_users,
    processing.extract_by_mime,
    processing.extract_pdf_text,
    processing.extract_docx_text,
    processing.extract_image_text,
    processing.profile_csv_files,
    processing.classify_documents,
    processing.extract_metadata,
    processing.build_document_prompts,
    processing.resolve_jobs,
    processing.fetch_job_objects,
    processing.route_dead_letters,
    processing.process_document_jobs,
    processing.ingest_uploads_end_to_end,
    metadata.parse_model_json,
    metadata.extract_invoices,
    metadata.extract_research_papers,
    metadata.extract_question_papers,
    metadata.extract_information_documents,
    metadata.invoice_spend_by_supplier,
    metadata.search_metadata,
    metadata.search_metadata_in_bulk,
    objects.inventory_object_store,
    objects.decode_object_events,
    objects.parse_queue_events,
    objects.parse_topic_events,
    objects.filter_object_events,
    objects.enrich_object_events,
    objects.catalog_queue_events,
    objects.catalog_topic_events,
    objects.catalog_first_queue_records,
    objects.count_processed_events,
    objects.upsert_object_events,
    objects.backfill_unnotified_objects,
)
