"""``pyspark.ml`` stages for churn preprocessing and explanation.

Stages with small fitted state (column kinds, fill values) keep it in Params
and save with the default writers. The category encoder keeps its dictionary
as a DataFrame and the forest explainer its node table; both save them as
Parquet next to the stage metadata, so a reloaded pipeline never needs the
training data again. All stages compose in ``Pipeline`` / ``PipelineModel``.
"""

import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
    DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators import cleaning, encoding
from churnkit.operators.explain import explained_predictions
from churnkit.operators.forest import NODE_SCHEMA, load_forest
from churnkit.schema import NULL_TOKENS, TOP_K


def _present(df, cols):
    return [c for c in (cols or []) if c in df.columns]


class NullTokenCleaner(Transformer, HasInputCols, DefaultParamsReadable,
                       DefaultParamsWritable):
    """Turn disguised null tokens into NULL in the string input columns."""

    tokens = Param(Params._dummy(), "tokens", "exact texts that mean missing",
                   typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols=None, tokens=None):
        super().__init__()
        self._setDefault(tokens=list(NULL_TOKENS))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return cleaning.normalize_nulls(
            df, _present(df, self.getInputCols()), self.getOrDefault(self.tokens))


class NanTextCleaner(Transformer, HasInputCols, DefaultParamsReadable,
                     DefaultParamsWritable):
    """Turn text spelling not-a-number into NULL in the string input columns."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return cleaning.nan_to_null(df, _present(df, self.getInputCols()))


class _NumericColsParams(HasInputCols):
    numericCols = Param(Params._dummy(), "numericCols",
                        "input columns fitted as numeric",
                        typeConverter=TypeConverters.toListString)


class NumericTypeCoercer(Estimator, _NumericColsParams, DefaultParamsReadable,
                         DefaultParamsWritable):
    """Fit which input columns are numeric: all present values are numeric text."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        cols = _present(df, self.getInputCols())
        numeric = cleaning.numeric_columns_of(cleaning.numeric_profile(df, cols))
        numeric = [c for c in cols if c in set(numeric)]
        return NumericTypeCoercerModel(inputCols=self.getInputCols(), numericCols=numeric)


class NumericTypeCoercerModel(Model, _NumericColsParams, DefaultParamsReadable,
                              DefaultParamsWritable):
    """Cast the fitted numeric columns to double; text that is not numeric
    (seen only after fitting) becomes NULL, so column types stay frozen."""

    @keyword_only
    def __init__(self, inputCols=None, numericCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return cleaning.apply_numeric_types(
            df, _present(df, self.getOrDefault(self.numericCols)))


class _FillParams(HasInputCols):
    textCols = Param(Params._dummy(), "textCols", "text columns",
                     typeConverter=TypeConverters.toListString)
    textFills = Param(Params._dummy(), "textFills", "mode of each text column",
                      typeConverter=TypeConverters.toListString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns",
                        typeConverter=TypeConverters.toListString)
    numericFills = Param(Params._dummy(), "numericFills",
                         "rounded mean of each numeric column",
                         typeConverter=TypeConverters.toListFloat)


class MissingValueImputer(Estimator, _FillParams, DefaultParamsReadable,
                          DefaultParamsWritable):
    """Fit the mode of each text column and the mean (rounded half away from
    zero to 2 places) of each numeric column; fails on an all-missing column."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        cols = _present(df, self.getInputCols())
        text, numeric = cleaning.fit_fill_values(df, cols)
        return MissingValueImputerModel(
            inputCols=self.getInputCols(),
            textCols=list(text), textFills=[text[c] for c in text],
            numericCols=list(numeric), numericFills=[float(numeric[c]) for c in numeric])


class MissingValueImputerModel(Model, _FillParams, DefaultParamsReadable,
                               DefaultParamsWritable):
    """Replace NULLs with the fitted fill values."""

    @keyword_only
    def __init__(self, inputCols=None, textCols=None, textFills=None, numericCols=None,
                 numericFills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self):
        text = dict(zip(self.getOrDefault(self.textCols), self.getOrDefault(self.textFills)))
        numeric = dict(zip(self.getOrDefault(self.numericCols),
                           self.getOrDefault(self.numericFills)))
        return text, numeric

    def _transform(self, df: DataFrame) -> DataFrame:
        text, numeric = self.fills()
        return cleaning.impute(
            df, {c: v for c, v in text.items() if c in df.columns},
            {c: v for c, v in numeric.items() if c in df.columns})


class _EncoderParams(HasInputCols):
    encodedCols = Param(Params._dummy(), "encodedCols", "text columns fitted for encoding",
                        typeConverter=TypeConverters.toListString)
    dictionarySizes = Param(Params._dummy(), "dictionarySizes",
                            "dictionary rows per encoded column",
                            typeConverter=TypeConverters.toListInt)
    broadcastRows = Param(Params._dummy(), "broadcastRows",
                          "largest dictionary broadcast to the tasks",
                          typeConverter=TypeConverters.toInt)


class CategoryEncoder(Estimator, _EncoderParams, DefaultParamsReadable,
                      DefaultParamsWritable):
    """Fit a frequency-ordered dictionary for every string input column."""

    @keyword_only
    def __init__(self, inputCols=None, broadcastRows=encoding.BROADCAST_DICTIONARY_ROWS):
        super().__init__()
        self._setDefault(broadcastRows=encoding.BROADCAST_DICTIONARY_ROWS)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        cols = cleaning.string_columns(df, _present(df, self.getInputCols()))
        dictionary, sizes = encoding.ranked_dictionary(df, cols)
        model = CategoryEncoderModel(
            inputCols=self.getInputCols(), encodedCols=cols,
            dictionarySizes=[int(sizes.get(c, 0)) for c in cols],
            broadcastRows=self.getOrDefault(self.broadcastRows))
        model.setDictionary(dictionary)
        return model


class _DataFrameStateWriter(MLWriter):
    def __init__(self, instance, attr, name):
        super().__init__()
        self.instance, self.attr, self.name = instance, attr, name

    def saveImpl(self, path):
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc)
        getattr(self.instance, self.attr).write.mode("errorifexists").parquet(
            os.path.join(path, self.name))


class _DataFrameStateReader(MLReader):
    def __init__(self, cls, setter, name):
        super().__init__()
        self.cls, self.setter, self.name = cls, setter, name

    def load(self, path):
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        inst = self.cls()
        DefaultParamsReader.getAndSetParams(inst, metadata)
        getattr(inst, self.setter)(self.sparkSession.read.parquet(os.path.join(path, self.name)))
        return inst


class CategoryEncoderModel(Model, _EncoderParams, MLReadable, MLWritable):
    """Replace each fitted text column by its code; unseen values give NULL."""

    @keyword_only
    def __init__(self, inputCols=None, encodedCols=None, dictionarySizes=None,
                 broadcastRows=None):
        super().__init__()
        self._setDefault(broadcastRows=encoding.BROADCAST_DICTIONARY_ROWS)
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        self.dictionary = None

    def setDictionary(self, dictionary: DataFrame):
        self.dictionary = dictionary
        return self

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = _present(df, self.getOrDefault(self.encodedCols))
        sizes = dict(zip(self.getOrDefault(self.encodedCols),
                         self.getOrDefault(self.dictionarySizes)))
        return encoding.encode_with_dictionary(
            df, self.dictionary, cols, sizes, self.getOrDefault(self.broadcastRows))

    def write(self):
        return _DataFrameStateWriter(self, "dictionary", "dictionary")

    @classmethod
    def read(cls):
        return _DataFrameStateReader(cls, "setDictionary", "dictionary")


class RatioFeature(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """outputCol = numeratorCol / denominatorCol, 0.0 when the denominator is 0."""

    numeratorCol = Param(Params._dummy(), "numeratorCol", "numerator column",
                         typeConverter=TypeConverters.toString)
    denominatorCol = Param(Params._dummy(), "denominatorCol", "denominator column",
                           typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, numeratorCol=None, denominatorCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from churnkit.operators.features import add_ratio
        return add_ratio(df, self.getOrDefault(self.numeratorCol),
                         self.getOrDefault(self.denominatorCol), self.getOutputCol())


class _ExplainerParams(Params):
    featureCols = Param(Params._dummy(), "featureCols", "model features in order",
                        typeConverter=TypeConverters.toListString)
    passThroughCols = Param(Params._dummy(), "passThroughCols",
                            "input columns copied to the output",
                            typeConverter=TypeConverters.toListString)
    topK = Param(Params._dummy(), "topK", "features reported per row",
                 typeConverter=TypeConverters.toInt)


class ForestExplainerModel(Model, _ExplainerParams, MLReadable, MLWritable):
    """Score rows with a forest node table and explain each score.

    Output: the pass-through columns, Prediction, Probability and
    Top_i_Feat / Top_i_Feat_SHAP for i = 1..topK.
    """

    @keyword_only
    def __init__(self, featureCols=None, passThroughCols=None, topK=TOP_K):
        super().__init__()
        self._setDefault(topK=TOP_K, passThroughCols=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        self.nodes = None
        self._forest = None

    def setNodes(self, nodes: DataFrame):
        self.nodes = nodes.select(*[F.col(c) for c in
                                    ("tree_id", "node_id", "feature", "threshold",
                                     "left_child", "right_child", "n0", "n1")])
        self._forest = None
        return self

    def forest(self):
        if self._forest is None:
            self._forest = load_forest(self.nodes, self.getOrDefault(self.featureCols))
        return self._forest

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in (self.getOrDefault(self.passThroughCols) or []) if c in df.columns]
        return explained_predictions(df, self.forest(), keep, self.getOrDefault(self.topK))

    def write(self):
        return _DataFrameStateWriter(self, "nodes", "nodes")

    @classmethod
    def read(cls):
        return _DataFrameStateReader(cls, "setNodes", "nodes")


def node_table(spark, rows) -> DataFrame:
    """A node table from Python tuples in NODE_SCHEMA order (for small forests)."""
    def as_float(v):
        return None if v is None else float(v)
    typed = [(t, n, f, as_float(th), l, r, as_float(a), as_float(b))
             for t, n, f, th, l, r, a, b in rows]
    return spark.createDataFrame(typed, NODE_SCHEMA)


class _StandardizerParams(HasInputCols):
    means = Param(Params._dummy(), "means", "fitted mean of each input column",
                  typeConverter=TypeConverters.toListFloat)
    stddevs = Param(Params._dummy(), "stddevs", "fitted standard deviation of each column",
                    typeConverter=TypeConverters.toListFloat)


class ColumnStandardizer(Estimator, _StandardizerParams, DefaultParamsReadable,
                         DefaultParamsWritable):
    """Example of a user-defined stage with fitted state: centres and scales
    numeric columns in place by their fitted mean and standard deviation.

    Subclassing ``Estimator``/``Model`` with the default Params readers and
    writers is all a stage needs to save, reload and nest in a pipeline.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        return ColumnStandardizerModel(
            inputCols=cols,
            means=[float(row[f"m{i}"] or 0.0) for i in range(len(cols))],
            stddevs=[float(row[f"s{i}"] or 0.0) for i in range(len(cols))])


class ColumnStandardizerModel(Model, _StandardizerParams, DefaultParamsReadable,
                              DefaultParamsWritable):
    """(x - mean) / stddev per fitted column; a zero spread gives 0.0."""

    @keyword_only
    def __init__(self, inputCols=None, means=None, stddevs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.means),
                           self.getOrDefault(self.stddevs)):
            centred = F.col(c).cast("double") - F.lit(m)
            exprs[c] = F.lit(0.0) if s == 0.0 else centred / F.lit(s)
        return df.withColumns(exprs)
