"""Text preprocessing operators for LLM training. The rest of linkflow does not depend on them."""

from linkflow.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
