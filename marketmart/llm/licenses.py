"""Find each file's licence by TF-IDF cosine to templates, or inherit it from a directory above.

Built-in functions do all the work. Whole files are searched, so a notice may stand anywhere. Equal
notices, which may head a third of all files, are scored once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from marketmart.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from marketmart.llm.texts import document_id, text_or_empty
from marketmart.runtime import broadcast_if_small, create_local_df, materialize

MIN_SIMILARITY = 0.65
UNKNOWN = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
)
# A passage can be a notice only if it holds one of these.
LICENSE_KEYWORDS = [
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
]
LICENSE_KEYWORDS += ["creative commons", "cc by", "cc-by", "cc0"]
# Words that introduce any licence alike, and would make an unknown one look like a known one.
STOP_WORDS = [
    "the",
    "this",
    "a",
    "is",
    "of",
    "under",
    "licensed",
    "released",
    "spdx",
    "identifier",
]
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
SENTENCE_BREAK = r"\n|[.;] "
FILE_KEY = ["doc_id", "repo", "path", "text_hash"]


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Each row's ``doc_id``, ``repo`` and ``path``, with its ``license`` and how that was found.

    ``origin`` is ``header`` or ``license_file`` for a match in the row's own ``text``. It is
    ``inherited`` if the licence is that of the nearest directory above that has licence files,
    named in ``license_dir``; several there are joined by AND. Otherwise it is ``none``.

    A licence file that matches nothing, even a null or empty one, is ``NOASSERTION`` and hides
    those further up. A row whose repo or path is null neither inherits nor bequeaths. Of several
    matches, a grant beats a mere reservation of rights; then the most matched text wins, and then
    the greatest id. ``templates`` has the columns ``license`` and ``text``.
    """
    if templates is None:
        schema = {"license": "string", "text": "string"}
        templates = create_local_df(files.sparkSession, TEMPLATES, schema)
    place = [col(name).cast("string").alias(name) for name in ("repo", "path")]
    files = files.select(document_id(), *place, text_or_empty())
    files = files.withColumn("text_hash", xxhash64("text"))
    steps = F.filter(split("path", "/"), lambda step: ~step.isin("", "."))
    files = files.select(
        struct(*FILE_KEY).alias("file"),
        "repo",
        F.slice(steps, 1, greatest(size(steps) - 1, lit(0))).alias("folder"),
        try_element_at(steps, lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("governs"),
        "text",
    )
    files = materialize(_extract_passages(files))
    own = materialize(_detect_file_licenses(files, templates, min_similarity))
    files = files.drop("passages").join(broadcast_if_small(own), "file", "left")
    files = files.withColumn(
        "license", coalesce("license", when(col("governs"), UNKNOWN))
    )
    inherited = materialize(_inherited_licenses(files))
    found = col("license").isNotNull()
    origin = when(col("governs"), "license_file").when(found, "header")
    origin = origin.when(col("above").isNotNull(), "inherited").otherwise("none")
    return files.join(broadcast_if_small(inherited), ["repo", "folder"], "left").select(
        "file.doc_id",
        "repo",
        "file.path",
        coalesce("license", "above.license").alias("license"),
        origin.alias("origin"),
        when(found, col("similarity"))
        .otherwise(col("above.similarity"))
        .alias("similarity"),
        when(~found, array_join("above.folder", "/")).alias("license_dir"),
    )


def match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """The closest template's ``license`` and ``similarity`` for each ``notice`` with its ``text``.

    Only shared terms are multiplied, by a join with the templates' postings. A term that no
    template has counts towards the notice's length with the least weight. ``evidence`` is the
    template's length times the squared cosine, so it grows with the amount of text that matched.
    """
    templates = templates.select("license", "text").dropna().distinct()
    n_templates = templates.count()
    terms = _term_frequencies(
        templates.withColumn("template", xxhash64("license", "text"))
    )
    holders = count("*").over(Window.partitionBy("term"))
    terms = terms.withColumn("idf", 1 + log((1 + n_templates) / (1 + holders)))
    weight = col("tf") * col("idf")
    length = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    terms = terms.withColumns({"weight": weight, "length": length})
    posting = struct("template", "license", "weight", "length")
    index = materialize(
        terms.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))
    )

    terms = _term_frequencies(notices).join(broadcast_if_small(index), "term", "left")
    own = col("tf") * coalesce("idf", lit(1.0))
    own_length = sqrt(F.sum(own**2).over(Window.partitionBy("notice")))
    terms = terms.withColumn("own", own / own_length).select(
        "notice", "own", inline("postings")
    )
    # Rounding keeps the order of a sum from deciding a tie.
    cosines = terms.groupBy("notice", "template", "license").agg(
        F.round(expr("sum(own * weight / length)"), 9).alias("similarity"),
        F.round(F.max("length"), 9).alias("length"),
    )
    evidence = (col("length") * col("similarity") ** 2).alias("evidence")
    best = F.max(struct("similarity", evidence, "license")).alias("best")
    return cosines.groupBy("notice").agg(best).select("notice", "best.*")


def _has_license_keyword(lower_case: Column) -> Column:
    return exists(lit(LICENSE_KEYWORDS), lambda cue: lower_case.contains(cue))


def _extract_passages(files: DataFrame) -> DataFrame:
    """Replace ``text`` by its paragraphs with a cue: singly, together and sentence by sentence.

    A licence file is a passage as a whole, too.
    """
    text = col("text")
    header = array_join("paragraphs", "\n")
    files = files.withColumn("text", lower(text))
    paragraphs = when(
        _has_license_keyword(text), split(text, PARAGRAPH_BREAK)
    ).otherwise(array())
    files = files.withColumn("paragraphs", F.filter(paragraphs, _has_license_keyword))
    sentences = F.filter(split(header, SENTENCE_BREAK), _has_license_keyword)
    passages = concat(
        "paragraphs", sentences, array(header, when(col("governs"), text))
    )
    passages = array_distinct(F.filter(passages, lambda passage: passage != ""))
    return files.withColumn("passages", passages).drop("text", "paragraphs")


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by a row for each word and word pair in it, with its damped count."""
    keys = [name for name in texts.columns if name != "text"]
    spelled = regexp_replace(lower("text"), "licenc", "licens")
    words = regexp_extract_all(spelled, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    texts = texts.withColumn(
        "words", F.filter(words, lambda word: ~word.isin(STOP_WORDS))
    )
    following = F.slice("words", 2, size("words"))
    pairs = zip_with(
        "words", following, lambda word, after: concat(word, lit(" "), after)
    )
    terms = texts.select(
        *keys, explode(array_compact(concat("words", pairs))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _detect_file_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    passages = files.select("file", explode("passages").alias("text"))
    passages = passages.withColumn("notice", unhex(sha2("text", 256)))
    distinct = passages.select("notice", "text").dropDuplicates(["notice"])
    matches = match_templates(distinct, templates).filter(
        col("similarity") >= min_similarity
    )
    matched = passages.drop("text").join(
        broadcast_if_small(materialize(matches)), "notice"
    )
    best = F.max(
        struct(
            col("license") != ALL_RIGHTS_RESERVED, "evidence", "license", "similarity"
        )
    )
    chosen = matched.groupBy("file").agg(best.alias("best"))
    return chosen.select("file", "best.license", "best.similarity")


def _inherited_licenses(files: DataFrame) -> DataFrame:
    """For each folder, the licences ``above`` it: those of the deepest ancestor that has any."""
    folders = files.select("repo", "folder").dropna().distinct()
    depths = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = depths.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    licensed = files.filter("governs").groupBy("repo", col("folder").alias("ancestor"))
    licensed = licensed.agg(
        array_join(sort_array(collect_set("license")), " AND ").alias("license"),
        F.min("similarity").alias("similarity"),
    )
    reached = ancestors.join(
        broadcast_if_small(materialize(licensed)), ["repo", "ancestor"]
    )
    above = struct(col("ancestor").alias("folder"), "license", "similarity")
    return reached.groupBy("repo", "folder").agg(max_by(above, "depth").alias("above"))
