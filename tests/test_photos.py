"""Photo metadata jobs against reference SQL, and split laws."""

import os

import pytest
from profilelab.plans import photos as P
from profilelab.plans import photos_sql as S

from .oracle import assert_same, duck

CASES = [
    ("read_photo_records", S.READ_PHOTO_RECORDS_SQL),
    ("quarantine_photo_records", S.QUARANTINE_PHOTO_RECORDS_SQL),
    ("drop_prefixed_ids", S.DROP_PREFIXED_IDS_SQL),
    ("fit_label_dictionary", S.FIT_LABEL_DICTIONARY_SQL),
    ("label_distribution", S.LABEL_DISTRIBUTION_SQL),
    ("build_manifest", S.BUILD_MANIFEST_SQL),
    ("coerce_labels", S.COERCE_LABELS_SQL),
    ("missing_image_files", S.MISSING_IMAGE_FILES_SQL),
    ("unlisted_image_files", S.UNLISTED_IMAGE_FILES_SQL),
    ("label_mix_by_business", S.LABEL_MIX_BY_BUSINESS_SQL),
    ("profile_manifest", S.PROFILE_MANIFEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data_dir), duck(data_dir), sql)


def test_quarantine_reasons_on_invented_lines(spark):
    # Invented delivery lines, made up for this test: a cut-short line, an
    # array, a missing id, an empty id, a hyphen id, an underscore id and a
    # record without label.
    lines = [
        ("b", 1, '{"photo_id": "a1", "label": "fo'),
        ("b", 2, '[{"photo_id": "a2"}]'),
        ("b", 3, '{"label": "food"}'),
        ("b", 4, '{"photo_id": "", "label": "food"}'),
        ("b", 5, '{"photo_id": "-x", "label": "menu"}'),
        ("b", 6, '{"photo_id": "_y", "label": "menu"}'),
        ("b", 7, '{"photo_id": "z\\u00e9", "label": null}'),
    ]
    from profilelab.operators.manifest import quarantined_lines
    from profilelab.sources.photos import parse_photo_lines

    df = spark.createDataFrame(lines, "batch string, line_no long, record string")
    got = {(r.line_no, r.reason) for r in quarantined_lines(parse_photo_lines(df)).collect()}
    assert got == {(1, "malformed"), (2, "malformed"), (3, "missing_id"), (4, "missing_id"), (5, "hyphen_id")}
    kept = parse_photo_lines(df).where("parse_ok").collect()
    assert {r.photo_id for r in kept} >= {"_y", "zé"}
