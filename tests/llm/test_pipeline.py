"""Test the pipeline end to end against reference implementations of its stages."""

import corpus_pipeline
from keytide.llm import queries
from keytide.llm.decontamination import normalize_text
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up_corpus import load_texts_by_id
from tests.llm.test_packing import expected_pieces, validate_and_count_sequences


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    raw_texts = load_texts_by_id(medium_dir)
    quality_filtered = {
        row.doc_id: raw_texts[row.doc_id]
        for row in queries.quality_verdicts(spark, medium_dir).filter("kept").collect()
    }
    line_deduped = {
        doc_id: "\n".join(lines)
        for doc_id, lines in brute_force.remove_boilerplate_lines(
            quality_filtered
        ).items()
    }
    components = brute_force.find_connected_components(
        {doc_id: brute_force.fingerprint(text) for doc_id, text in line_deduped.items()}
    )
    near_deduped = {
        doc_id: normalize_text(line_deduped[doc_id]) for doc_id in components.values()
    }
    benchmark_items = [
        normalize_text(item)
        for item in load_texts_by_id(medium_dir, "benchmark").values()
    ]
    decontaminated = {
        doc_id: line_deduped[doc_id]
        for doc_id, text in near_deduped.items()
        if not any(item in text for item in benchmark_items)
    }
    assert (
        len(raw_texts) > len(quality_filtered) > len(near_deduped) > len(decontaminated)
        and line_deduped != quality_filtered
    )

    packed_df = corpus_pipeline.run(spark, medium_dir)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        expected_pieces(decontaminated),
    )
    assert validate_and_count_sequences(packed_df, 1024)
