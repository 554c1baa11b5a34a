"""Declared schema of the experiment-tracking store.

Every table is described once here: its Spark schema, key, required columns,
references, value lists and text widths. Readers, audits, validation and
deletes are all driven from these declarations, so a rule is stated in one
place only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
SCORE = T.DecimalType(5, 4)
LOSS = T.DecimalType(10, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class Reference:
    """A foreign key: child columns naming the key columns of a parent table."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    # A row whose parent is deleted stays, with these columns NULL; otherwise it is deleted too.
    clears: bool = False

    @property
    def rule(self) -> str:
        return "fk:" + ",".join(self.columns)


@dataclass(frozen=True)
class Table:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    nullable: frozenset[str] = frozenset()
    references: tuple[Reference, ...] = ()
    # Rows of these tables may be delivered more than once.
    may_repeat: bool = False
    # Rows that agree on the key are whole copies of each other.
    key_names_copies: bool = True
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    widths: dict[str, int] = field(default_factory=dict)
    # Columns that new rows may omit: a generated id, the load time, and flags that start as false.
    new_id: str | None = None
    load_times: tuple[str, ...] = ()
    false_flags: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    @property
    def id_columns(self) -> list[str]:
        return [c for c in self.columns if c in ID_COLUMNS]


# Columns that hold canonical lower-case UUID text wherever they occur.
ID_COLUMNS = frozenset(
    ["user_id", "model_id", "dataset_id", "run_id", "artifact_id",
     "deployment_id", "compared_with", "target_id"]
)

# Allowed values of the enumerated columns, in their declared order.
USER_ROLES = ("Data Scientist", "ML Engineer", "Data Administrator", "Surfer")
MODEL_CATEGORIES = ("Supervised Learning", "Unsupervised Learning", "Semi-Supervised Learning",
                    "Reinforcement Learning", "Deep Learning", "Other")
PROBLEM_TYPES = ("Classification", "Regression", "Clustering", "Object Detection", "NLP",
                 "Computer Vision", "Generative", "Other")
LICENSE_TYPES = ("MIT", "Apache-2.0", "GPL-3.0", "CC-BY-4.0", "Proprietary", "Other")
DATASET_STATUSES = ("Active", "Deprecated", "Draft")
MODEL_VERSION_STATUSES = ("Staging", "Production", "Archived", "Deprecated")
RUN_STATUSES = ("Pending", "Running", "Completed", "Failed", "Cancelled")
PARAMETER_TYPES = ("int", "float", "string", "bool")
FILE_TYPES = ("weights", "config", "script", "tokenizer", "onnx", "checkpoint", "log", "other")
DEPLOYMENT_STATUSES = ("Staging", "Production", "Failed", "Retired", "Rolled Back")
ENVIRONMENTS = ("Development", "Staging", "Production")
SPLIT_TYPES = ("Train", "Validation", "Test", "Full")
LINK_TYPES = ("model", "dataset", "deployment")
# Roles a user_link row may carry, per link type: model access, dataset
# contribution and deployment duty.
LINK_ROLES = {
    "model": ("Owner", "Editor", "Viewer"),
    "dataset": ("Creator", "Curator", "Annotator", "Reviewer"),
    "deployment": ("Owner", "Operator", "Observer"),
}
# Parent table of a user_link target, per link type.
LINK_TARGETS = {"model": "model", "dataset": "dataset", "deployment": "deployment"}

USERS = Table(
    "users",
    _schema(("user_id", S), ("password_hash", S), ("role", S), ("created_at", TS),
            ("email", S), ("first_name", S), ("middle_name", S), ("last_name", S)),
    key=("user_id",),
    nullable=frozenset(["middle_name", "last_name"]),
    enums={"role": USER_ROLES},
    widths={"password_hash": 255, "role": 25, "email": 255, "first_name": 50,
            "middle_name": 50, "last_name": 50},
    new_id="user_id", load_times=("created_at",),
)

MODEL = Table(
    "model",
    _schema(("model_id", S), ("model_name", S), ("description", S), ("problem_type", S),
            ("license_type", S), ("is_public", T.BooleanType()), ("created_at", TS),
            ("category", S)),
    key=("model_id",),
    enums={"category": MODEL_CATEGORIES, "problem_type": PROBLEM_TYPES,
           "license_type": LICENSE_TYPES},
    widths={"model_name": 100, "problem_type": 50, "license_type": 50, "category": 50},
    new_id="model_id", load_times=("created_at",), false_flags=("is_public",),
)

DATASET = Table(
    "dataset",
    _schema(("dataset_id", S), ("dataset_name", S), ("description", S), ("status", S),
            ("source", S), ("created_at", TS), ("is_public", T.BooleanType())),
    key=("dataset_id",),
    enums={"status": DATASET_STATUSES},
    widths={"dataset_name": 100, "status": 20, "source": 255},
    new_id="dataset_id", load_times=("created_at",), false_flags=("is_public",),
)

MODEL_VERSION = Table(
    "model_version",
    _schema(("model_id", S), ("version_no", S), ("algorithm", S), ("status", S),
            ("created_at", TS), ("description", S)),
    key=("model_id", "version_no"),
    references=(Reference(("model_id",), "model", ("model_id",)),),
    enums={"status": MODEL_VERSION_STATUSES},
    widths={"version_no": 20, "algorithm": 100, "status": 50},
    load_times=("created_at",),
)

DATASET_VERSION = Table(
    "dataset_version",
    _schema(("dataset_id", S), ("version_no", S), ("changelog", S), ("num_rows", T.LongType()),
            ("num_features", T.IntegerType()), ("created_at", TS)),
    key=("dataset_id", "version_no"),
    references=(Reference(("dataset_id",), "dataset", ("dataset_id",)),),
    widths={"version_no": 20},
    load_times=("created_at",),
)

TRAINING_RUN = Table(
    "training_run",
    _schema(("run_id", S), ("status", S), ("created_at", TS), ("start_time", TS),
            ("end_time", TS), ("user_id", S), ("model_id", S), ("version_no", S)),
    key=("run_id",),
    nullable=frozenset(["end_time", "user_id"]),
    references=(
        Reference(("user_id",), "users", ("user_id",), clears=True),
        Reference(("model_id", "version_no"), "model_version", ("model_id", "version_no")),
    ),
    may_repeat=True,
    enums={"status": RUN_STATUSES},
    widths={"status": 50, "version_no": 20},
    new_id="run_id", load_times=("created_at",),
)

HYPERPARAMETER = Table(
    "hyperparameter",
    _schema(("run_id", S), ("parameter_name", S), ("data_type", S), ("value", S)),
    key=("run_id", "parameter_name"),
    references=(Reference(("run_id",), "training_run", ("run_id",)),),
    may_repeat=True,
    enums={"data_type": PARAMETER_TYPES},
    widths={"parameter_name": 100, "data_type": 20, "value": 255},
)

EVALUATION_METRIC = Table(
    "evaluation_metric",
    _schema(("run_id", S), ("snapshot_id", T.LongType()), ("recall", SCORE), ("accuracy", SCORE),
            ("recorded_at", TS), ("validation_loss", LOSS), ("precision_score", SCORE),
            ("f1_score", SCORE)),
    key=("run_id", "snapshot_id"),
    references=(Reference(("run_id",), "training_run", ("run_id",)),),
    may_repeat=True,
    load_times=("recorded_at",),
)

MODEL_ARTIFACT = Table(
    "model_artifact",
    _schema(("artifact_id", S), ("user_id", S), ("run_id", S), ("file_size", T.LongType()),
            ("file_path", S), ("uploaded_at", TS), ("file_types", T.ArrayType(S, True))),
    key=("artifact_id",),
    nullable=frozenset(["user_id", "run_id"]),
    references=(
        Reference(("user_id",), "users", ("user_id",), clears=True),
        Reference(("run_id",), "training_run", ("run_id",)),
    ),
    new_id="artifact_id", load_times=("uploaded_at",),
)

DEPLOYMENT = Table(
    "deployment",
    _schema(("deployment_id", S), ("deployed_at", TS), ("status", S), ("retired_at", TS),
            ("server_info", S), ("environment", S), ("model_id", S), ("version_number", S),
            ("compared_with", S)),
    key=("deployment_id",),
    nullable=frozenset(["retired_at", "compared_with"]),
    references=(
        Reference(("model_id", "version_number"), "model_version", ("model_id", "version_no")),
        Reference(("compared_with",), "deployment", ("deployment_id",), clears=True),
    ),
    enums={"status": DEPLOYMENT_STATUSES, "environment": ENVIRONMENTS},
    widths={"status": 50, "environment": 50, "version_number": 20},
    new_id="deployment_id", load_times=("deployed_at",),
)

DATASET_USED = Table(
    "dataset_used",
    _schema(("run_id", S), ("dataset_id", S), ("version_no", S), ("split_type", S)),
    key=("run_id", "dataset_id", "version_no"),
    references=(
        Reference(("run_id",), "training_run", ("run_id",)),
        Reference(("dataset_id", "version_no"), "dataset_version", ("dataset_id", "version_no")),
    ),
    may_repeat=True,
    enums={"split_type": SPLIT_TYPES},
    widths={"version_no": 20, "split_type": 20},
)

# One table for the three user bridges: model access, dataset contribution
# and deployment duty. Its target reference depends on link_type, so the
# audits treat it separately.
USER_LINK = Table(
    "user_link",
    _schema(("user_id", S), ("link_type", S), ("target_id", S), ("link_role", S)),
    key=("user_id", "link_type", "target_id"),
    references=(Reference(("user_id",), "users", ("user_id",)),),
    may_repeat=True,
    key_names_copies=False,
    enums={"link_type": LINK_TYPES},
    widths={"link_type": 20, "link_role": 50},
)

# Parents before children: the order used to load, validate and delete.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (USERS, MODEL, DATASET, MODEL_VERSION, DATASET_VERSION, TRAINING_RUN,
              HYPERPARAMETER, EVALUATION_METRIC, MODEL_ARTIFACT, DEPLOYMENT, DATASET_USED,
              USER_LINK)
}
