"""Reference SQL for the workflow run jobs."""

CURRENT_RECORDS = """
SELECT * FROM run_records
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY reported_at DESC, record_id DESC) = 1
"""

_ARTIFACT_EVENTS = """
mentions AS (
    SELECT * FROM (
        SELECT run_id, record_id, reported_at, experiment, unnest(range(len(events))) AS event_no,
               unnest(events, max_depth := 2)
        FROM run_records
    ) WHERE artifact_id IS NOT NULL
), parents AS (
    SELECT DISTINCT written.artifact_id, run_id, used.artifact_id AS parent_id
    FROM mentions written JOIN mentions used USING (run_id)
    WHERE written.event_type IN ('OUTPUT', 'DECLARED_OUTPUT')
      AND used.event_type IN ('INPUT', 'DECLARED_INPUT')
)"""

BEST_RUNS = f"""
WITH measured AS (
    SELECT *, [m.value FOR m IN metrics IF m.name = 'auc'][-1] AS auc FROM ({CURRENT_RECORDS})
)
SELECT experiment, run_name, run_id, auc,
       count(*) OVER (PARTITION BY experiment, run_name) AS n_runs
FROM measured WHERE state = 'COMPLETED' AND isfinite(auc)
QUALIFY row_number() OVER (
    PARTITION BY experiment, run_name ORDER BY auc DESC, reported_at DESC, run_id DESC) = 1
"""

PARENT_ARTIFACTS = f"WITH {_ARTIFACT_EVENTS} SELECT * FROM parents"

SOURCE_DATASETS = f"""
WITH RECURSIVE {_ARTIFACT_EVENTS},
reached(model_id, ancestor_id, hops) USING KEY (model_id, ancestor_id) AS (
    SELECT DISTINCT artifact_id, artifact_id, 0 FROM mentions WHERE artifact_type = 'Model'
    UNION ALL
    SELECT DISTINCT model_id, parent_id, hops + 1
    FROM reached JOIN parents ON artifact_id = ancestor_id
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached seen
        WHERE seen.model_id = reached.model_id AND seen.ancestor_id = parent_id)
)
SELECT model_id, ancestor_id AS dataset_id, hops FROM reached
WHERE hops > 0
  AND ancestor_id IN (SELECT artifact_id FROM mentions WHERE artifact_type = 'DataSet')
"""

ARTIFACT_LISTING = f"""
WITH {_ARTIFACT_EVENTS}, latest AS (
    SELECT * FROM mentions QUALIFY row_number() OVER (
        PARTITION BY artifact_id ORDER BY reported_at DESC, record_id DESC, event_no DESC) = 1
), named AS (
    SELECT artifact_id, entry.name AS property_name, entry.value AS property_value
    FROM (SELECT artifact_id, unnest(properties) AS entry, unnest(range(len(properties))) AS i
          FROM latest)
    WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artifact_id, entry.name ORDER BY i DESC) = 1
)
SELECT artifact_id, property_name, property_value, artifact_type, uri, experiment
FROM latest LEFT JOIN named USING (artifact_id)
"""
