"""Counters of the plan that a DataFrame was collected with."""


def counted(df, operator: str, metric: str) -> list[int]:
    """The counter's value in each operator of the executed plan whose class name contains ``operator``."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif operator in kind:
            found.append(node.metrics().apply(metric).value())
        nodes += [node.children().apply(at) for at in range(node.children().size())]
    return found
