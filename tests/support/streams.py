"""Fault injection helpers for streaming jobs."""

from pathlib import Path


def delete_last_commit(root: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just before the last micro-batch was committed."""
    commit_dirs = list(Path(root).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
