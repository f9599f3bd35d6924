"""Format conversations for fine-tuning, deduplicating shared prefixes of turns."""

from greenhorn.llm.chat.jobs import format_conversations, read_conversations
from greenhorn.llm.chat.template import ChatTemplate

__all__ = ["ChatTemplate", "format_conversations", "read_conversations"]
