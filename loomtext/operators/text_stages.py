"""Text stages: assemblers, sentence detector, tokenizer, token cleaners, finishers.

Each stage is one projection over nested annotation arrays; none shuffles.
Expensive pieces (regex extraction, prefix sums) are bound to a working
column first and dropped after, so no lambda re-evaluates them per element.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomtext.functions.annotations import ANNOTATIONS, annotation, document, empty_annotations
from loomtext.functions.text import (
    DEFAULT_ABBREVIATIONS, PIECE_PATTERN, WHITE_SPACE, nested_prefix_offsets, sentence_pieces,
)
from loomtext.operators.base import Stage, flatten_names


def _tmp(name: str) -> str:
    return f"__{name}_{uuid.uuid4().hex[:6]}"


def _annotation_inputs(df: DataFrame, cols: list[str]) -> Column:
    """Concatenate several annotation columns into one array (null → empty)."""
    parts = [F.coalesce(F.col(c), empty_annotations()) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def nested_token_annotations(df: DataFrame, annos: Column, out: str, kind: str = "token") -> DataFrame:
    """Tokens of every annotation in ``annos`` with spans in the original text."""
    src, pieces, starts = _tmp("src"), _tmp("pieces"), _tmp("starts")
    df = df.withColumn(src, annos)
    df = df.withColumn(pieces, F.transform(
        F.col(src), lambda a: F.coalesce(F.regexp_extract_all(a["result"], F.lit(PIECE_PATTERN), 0),
                                         F.array().cast("array<string>"))))
    df = df.withColumn(starts, nested_prefix_offsets(F.transform(F.col(pieces), lambda ps: F.transform(ps, F.length))))

    # The Arrow function's output is only ever a direct argument of zip_with,
    # never inside a lambda body, so Spark evaluates it once per row.
    paired = F.zip_with(F.col(pieces), F.col(starts), lambda ps, ss: F.arrays_zip(ps.alias("p"), ss.alias("s")))

    def per_annotation(a, pst):
        pairs = F.filter(pst, lambda x: ~x["p"].rlike(r"^\s"))
        sentence = F.coalesce(a["metadata"]["sentence"], F.lit("0"))
        return F.transform(pairs, lambda x: annotation(
            kind, a["begin"] + x["s"], a["begin"] + x["s"] + F.length(x["p"]) - 1, x["p"],
            F.create_map(F.lit("sentence"), sentence)))

    df = df.withColumn(out, F.flatten(F.zip_with(F.col(src), paired, per_annotation)))
    return df.drop(src, pieces, starts)


def nested_sentence_annotations(df: DataFrame, annos: Column, out: str, abbreviations=DEFAULT_ABBREVIATIONS) -> DataFrame:
    """Trimmed sentences of every annotation in ``annos``, numbered across the row."""
    src, pieces, starts = _tmp("src"), _tmp("pieces"), _tmp("starts")
    df = df.withColumn(src, annos)
    df = df.withColumn(pieces, F.transform(F.col(src), lambda a: sentence_pieces(a["result"], abbreviations)))
    df = df.withColumn(starts, nested_prefix_offsets(F.transform(F.col(pieces), lambda ps: F.transform(ps, F.length))))
    ws = F.lit(WHITE_SPACE)

    paired = F.zip_with(F.col(pieces), F.col(starts), lambda ps, ss: F.arrays_zip(ps.alias("p"), ss.alias("s")))

    def per_annotation(a, pst):
        pairs = F.transform(pst, lambda x: F.struct(
            (x["s"] + F.length(x["p"]) - F.length(F.ltrim(x["p"], ws))).alias("b"),
            F.btrim(x["p"], ws).alias("t")))
        kept = F.filter(pairs, lambda x: F.length(x["t"]) > 0)
        return F.transform(kept, lambda x: F.struct((a["begin"] + x["b"]).alias("b"), x["t"].alias("t")))

    flat = _tmp("flat")
    df = df.withColumn(flat, F.flatten(F.zip_with(F.col(src), paired, per_annotation)))
    df = df.withColumn(out, F.transform(F.col(flat), lambda x, i: annotation(
        "document", x["b"], x["b"] + F.length(x["t"]) - 1, x["t"],
        F.create_map(F.lit("sentence"), i.cast("string")))))
    return df.drop(src, pieces, starts, flat)


class DocumentAssembler(Stage):
    """String column → one ``document`` annotation spanning the whole text."""

    kind = "document_assembler"

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output_col, document(F.col(self.input_col)))


class MultiDocumentAssembler(Stage):
    """Several string columns → one ``document`` column each, in one projection."""

    kind = "multi_document_assembler"

    def _transform(self, df: DataFrame) -> DataFrame:
        outs = flatten_names(self.conf.get("outputCols"))
        return df.withColumns({o: document(F.col(i)) for i, o in zip(self.input_cols, outs)})


class SentenceDetector(Stage):
    kind = "sentence_detector"
    defaults = {"inputCols": ["document"], "outputCol": "sentence"}

    def _transform(self, df: DataFrame) -> DataFrame:
        abbreviations = self.p("abbreviations", DEFAULT_ABBREVIATIONS)
        return nested_sentence_annotations(df, _annotation_inputs(df, self.input_cols), self.output_col, abbreviations)


class Tokenizer(Stage):
    kind = "tokenizer"

    def _transform(self, df: DataFrame) -> DataFrame:
        return nested_token_annotations(df, _annotation_inputs(df, self.input_cols), self.output_col)


class Normalizer(Stage):
    """Remove each cleanup pattern in order, then lower-case; drop emptied tokens."""

    kind = "normalizer"
    defaults = {"lowercase": True, "cleanupPatterns": []}

    def _transform(self, df: DataFrame) -> DataFrame:
        patterns = list(self.p("cleanupPatterns") or [])
        lower = bool(self.p("lowercase", True))

        def clean(r):
            for pat in patterns:
                r = F.regexp_replace(r, pat, "")
            return F.lower(r) if lower else r

        cleaned = F.transform(F.col(self.input_col), lambda a: a.withField("result", clean(a["result"])).withField(
            "annotatorType", F.lit("token")))
        return df.withColumn(self.output_col, F.filter(cleaned, lambda a: F.length(a["result"]) > 0))


def english_stop_words() -> list[str]:
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def default_stop_words(lang: str) -> list[str]:
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords(lang)


class StopWordsCleaner(Stage):
    """Drop stop words, keeping order and repeats of the rest."""

    kind = "stopwords_cleaner"
    defaults = {"caseSensitive": False}

    def _transform(self, df: DataFrame) -> DataFrame:
        words = self.p("stopWords") or english_stop_words()
        case = bool(self.p("caseSensitive", False))
        listed = sorted(set(words if case else [w.lower() for w in words]))
        key = (lambda r: r) if case else F.lower
        # isin over many literals becomes a hash-set test (InSet) in Catalyst.
        return df.withColumn(self.output_col, F.filter(
            F.col(self.input_col), lambda a: ~F.coalesce(key(a["result"]).isin(*listed), F.lit(False))))


class DocumentNormalizer(Stage):
    """Regex clean-up of whole documents: ``clean`` replaces matches, ``extract`` keeps them."""

    kind = "document_normalizer"
    defaults = {"action": "clean", "patterns": ["<[^>]*>"], "replacement": " "}

    def _transform(self, df: DataFrame) -> DataFrame:
        action = self.p("action", "clean")
        patterns = list(self.p("patterns") or [])
        replacement = self.p("replacement", " ")
        lower = bool(self.p("lowercase", False))

        def clean(r):
            if action == "extract":
                joined = "|".join(f"(?:{p})" for p in patterns) or "$^"
                r = F.array_join(F.regexp_extract_all(r, F.lit(joined), 0), " ")
            else:
                for pat in patterns:
                    r = F.regexp_replace(r, pat, replacement)
            r = F.btrim(F.regexp_replace(r, r"[ \t\r\n\f]+", " "), F.lit(" "))
            return F.lower(r) if lower else r

        def rebuild(a):
            text = clean(a["result"])
            return annotation("document", F.lit(0), F.length(text) - 1, text, a["metadata"])

        return df.withColumn(self.output_col, F.transform(F.col(self.input_col), rebuild))


def with_iob_chunks(df: DataFrame, tags_col: str, out_col: str, sentences_col: str | None = None) -> DataFrame:
    """Add ``out_col``: chunks of an IOB tag array as ``array<struct<first,last,entity>>``.

    ``B-X`` opens a chunk; ``I-X`` extends an open chunk of type X, else opens
    one; any other tag, a change of sentence, or the end closes it. The
    upper-cased tags and the boundary positions are bound to working columns,
    so each is computed once per row and the whole step is linear.
    """
    up, bounds = _tmp("up"), _tmp("bounds")
    df = df.withColumn(up, F.transform(F.coalesce(F.col(tags_col), F.array().cast("array<string>")), F.upper))
    u = F.col(up)
    n = F.size(u)
    sent = F.col(sentences_col) if sentences_col else None

    def inside(i):
        return F.coalesce(u[i].rlike("^[BI]-."), F.lit(False))

    def typ(i):
        return F.substring(u[i], 3, 1 << 20)

    def continues(i):
        prev = F.greatest(i - 1, F.lit(0))
        same = i > 0
        if sent is not None:
            same = same & F.coalesce(sent[i] == sent[prev], F.lit(False))
        return same & inside(prev) & (typ(prev) == typ(i)) & ~u[i].startswith("B-")

    def opens(i):
        return inside(i) & ~continues(i)

    df = df.withColumn(bounds, F.when(n > 0, F.filter(F.sequence(F.lit(0), n - 1), lambda i: opens(i) | ~inside(i)))
                       .otherwise(F.array().cast("array<int>")))
    b = F.col(bounds)
    m = F.size(b)
    js = F.when(m > 0, F.sequence(F.lit(0), m - 1)).otherwise(F.array().cast("array<int>"))
    chunks = F.transform(F.filter(js, lambda j: opens(b[j])), lambda j: F.struct(
        b[j].cast("int").alias("first"),
        (F.coalesce(F.get(b, j + 1), n) - 1).cast("int").alias("last"),
        typ(b[j]).alias("entity")))
    return df.withColumn(out_col, chunks).drop(up, bounds)


class NerConverter(Stage):
    """IOB tags on tokens → ``chunk`` annotations with exact text and type."""

    kind = "ner_converter"

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.input_cols
        doc_col, tok_col, ner_col = cols[0], cols[1], cols[2]
        tags, chunks = _tmp("tags"), _tmp("chunks")
        docs = F.coalesce(F.col(doc_col), empty_annotations())
        sents = _tmp("sents")
        df = df.withColumn(tags, F.transform(F.coalesce(F.col(ner_col), empty_annotations()), lambda a: a["result"]))
        df = df.withColumn(sents, F.transform(F.coalesce(F.col(tok_col), empty_annotations()),
                                              lambda a: a["metadata"]["sentence"]))
        df = with_iob_chunks(df, tags, chunks, sents)
        toks = F.coalesce(F.col(tok_col), empty_annotations())
        # Chunk text is cut from the document holding the span (offsets are global).
        full_text = F.get(docs, 0)

        def to_chunk(c, i):
            begin = toks[c["first"]]["begin"]
            end = toks[c["last"]]["end"]
            holder = F.filter(docs, lambda d: (d["begin"] <= begin) & (d["end"] >= end))
            d = F.coalesce(F.get(holder, 0), full_text)
            text = F.substring(d["result"], begin - d["begin"] + 1, end - begin + 1)
            return annotation("chunk", begin, end, text, F.create_map(
                F.lit("entity"), c["entity"], F.lit("sentence"), F.coalesce(toks[c["first"]]["metadata"]["sentence"], F.lit("0")),
                F.lit("chunk"), i.cast("string")))

        df = df.withColumn(self.output_col, F.transform(F.col(chunks), to_chunk))
        return df.drop(tags, chunks, sents)


class Chunk2Doc(Stage):
    """Each chunk becomes a ``document`` annotation for a second pass."""

    kind = "chunk2doc"

    def _transform(self, df: DataFrame) -> DataFrame:
        src = _annotation_inputs(df, self.input_cols)
        return df.withColumn(self.output_col, F.transform(src, lambda a: a.withField("annotatorType", F.lit("document"))))


def metadata_string(meta: Column, value_sep: str = "#") -> Column:
    entries = F.array_sort(F.map_entries(F.coalesce(meta, F.create_map().cast("map<string,string>"))))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("->"), e["value"])), value_sep)


def is_annotation_type(dtype) -> bool:
    from pyspark.sql.types import ArrayType, StructType
    return (isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)
            and {"annotatorType", "begin", "end", "result"} <= set(dtype.elementType.fieldNames()))


class Finisher(Stage):
    """Annotation columns → plain strings or string arrays, then drop annotations.

    String mode joins results with ``annotationSplitSymbol``; array mode keeps
    them as ``array<string>``. With ``includeMetadata`` each annotation's
    metadata, as ``key->value`` items sorted by key and joined by
    ``valueSplitSymbol``, goes to ``<outputCol>_metadata``. With ``parseEmbeddingsVectors`` a vector annotation gives
    its numbers, joined by ``valueSplitSymbol``, in place of its token.
    """

    kind = "finisher"
    defaults = {"includeMetadata": False, "outputAsArray": False, "cleanAnnotations": True,
                "parseEmbeddingsVectors": False,
                "annotationSplitSymbol": "@", "valueSplitSymbol": "#"}

    def _transform(self, df: DataFrame) -> DataFrame:
        ins = self.input_cols
        outs = flatten_names(self.conf.get("outputCols")) or [f"finished_{c}" for c in ins]
        meta = bool(self.p("includeMetadata"))
        as_array = bool(self.p("outputAsArray"))
        asep = self.p("annotationSplitSymbol", "@")
        vsep = self.p("valueSplitSymbol", "#")
        vectors = bool(self.p("parseEmbeddingsVectors"))

        def plain(a):
            numbers = F.array_join(a["embeddings"].cast("array<string>"), vsep)
            return F.when(a["annotatorType"].endswith("_embeddings"), numbers).otherwise(
                a["result"]) if vectors else a["result"]

        exprs = {}
        for i, o in zip(ins, outs):
            annos = F.coalesce(F.col(i), empty_annotations())
            res = F.transform(annos, plain)
            metas = F.transform(annos, lambda a: metadata_string(a["metadata"], vsep))
            if as_array:
                exprs[o] = res
                if meta:
                    exprs[f"{o}_metadata"] = metas
            else:
                exprs[o] = F.array_join(res, asep)
                if meta:
                    exprs[f"{o}_metadata"] = F.array_join(metas, asep)
        out = df.withColumns(exprs)
        if self.p("cleanAnnotations", True):
            drop = [f.name for f in df.schema.fields if is_annotation_type(f.dataType) and f.name not in exprs]
            out = out.drop(*drop)
        return out


class EmbeddingsFinisher(Stage):
    """Vector annotations → ``array<array<float>>`` (or dense vectors)."""

    kind = "embeddings_finisher"
    defaults = {"outputAsVector": False, "cleanAnnotations": True}

    def _transform(self, df: DataFrame) -> DataFrame:
        ins = self.input_cols
        outs = flatten_names(self.conf.get("outputCols")) or [f"finished_{c}" for c in ins]
        exprs = {}
        for i, o in zip(ins, outs):
            vecs = F.transform(F.coalesce(F.col(i), empty_annotations()), lambda a: a["embeddings"])
            if self.p("outputAsVector"):
                from pyspark.ml.functions import array_to_vector
                vecs = F.transform(vecs, lambda v: array_to_vector(v))
            exprs[o] = vecs
        out = df.withColumns(exprs)
        if self.p("cleanAnnotations", True):
            out = out.drop(*[c for c in ins if c not in exprs])
        return out


__all__ = [
    "ANNOTATIONS", "DocumentAssembler", "MultiDocumentAssembler", "SentenceDetector", "Tokenizer", "Normalizer",
    "StopWordsCleaner", "DocumentNormalizer", "NerConverter", "Chunk2Doc", "Finisher", "EmbeddingsFinisher",
    "with_iob_chunks", "metadata_string", "english_stop_words", "default_stop_words",
]
